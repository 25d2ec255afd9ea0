"""Report tests for what SQL comparisons cannot cover: ordering, parameters, views and plans."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import day, make_traveler, get_physical_plan, records, rows, run_sql
from tourledger import Store
from tourledger.operators.frames import create_literal_df
from tourledger.plans.reports import (
    access,
    clients,
    estimates,
    operations,
    search,
    travelers,
)
from tourledger.plans.reports.views import register_views
from tourledger.sqltext import load_sql


@pytest.fixture
def small(store_of):
    flights = [
        {"departure_date": day(offset), "agent_id": 1} for offset in (-1, 0, 30, 31)
    ]
    return store_of(
        app_users=[
            {
                "first_name": "Al",
                "middle_name": "M",
                "last_name": "Bee",
                "user_role": "admin",
                "is_active": True,
            },
            {
                "user_role": "client",
                "is_active": True,
                "clients_access_to": [2, None, 2],
            },
            {"user_role": "admin", "is_active": None, "clients_access_to": [1]},
        ],
        client_accounts=[
            {"client_name": "Zed", "lead_agent_1": 1},
            {"client_name": "ábe"},
            {"client_name": "Idle"},
        ],
        travelers=[make_traveler("Ana", "Fam"), make_traveler("Bo", "Li")],
        air_bookings=flights,
        hotel_transient_bookings=[
            {"client_id": 2, "status": "Cancelled", "confirmation_number": "Hé1"},
            {"check_in_date": day(-1), "check_out_date": day(3), "gds_pnr": "HE1"},
        ],
        chauffeur_bookings=[{"ride_date": day(40), "additional_travelers": [2, 2, 1]}],
        service_bookings=[
            {"booking_type": "Group Hotel", "start_date": day(), "end_date": day(-2)}
        ],
    )


def test_upcoming_bookings_are_sorted_by_date_and_normalized_client_name(spark, small):
    bookings = records(operations.upcoming_bookings(spark, small))
    assert [(row["client_name"], row["service_date"]) for row in bookings] == [
        ("ábe", day()),
        ("Zed", day()),
        ("Zed", day(30)),
    ]
    later_df = operations.upcoming_bookings(spark, small, today=day(31), days=9)
    assert rows(later_df, "booking_type", "booking_id") == [
        ("Air", 4),
        ("Chauffeur", 1),
    ]
    assert rows(spark.table("upcoming_bookings")) == rows(later_df)


def test_client_summary_counts_are_not_inflated_by_join_fan_out(spark, small):
    count_columns = ("total_travelers", "total_air_bookings", "total_hotel_bookings")
    assert rows(
        clients.client_summary(spark, small), "cid", "lead_agent_name", *count_columns
    ) == [
        (1, "Al Bee", 2, 4, 1),
        (2, None, 0, 0, 1),
        (3, None, 0, 0, 0),
    ]


def test_client_bookings_date_range_is_inclusive(spark, small):
    bookings = records(clients.client_bookings(spark, small, 1, day(30), day(40)))
    assert [row["date"] for row in bookings] == [day(30), day(31), day(40)]
    for args in [(1, day(40), day(30)), (None, day(0), day(40)), (1, None, day(40))]:
        assert clients.client_bookings(spark, small, *args).isEmpty()


def test_reports_filter_by_traveler_or_agent(spark, small):
    itinerary_df = travelers.traveler_itineraries(spark, small, traveler_id=2)
    assert rows(itinerary_df, "item_number", "booking_type", "is_primary") == [
        (1, "Chauffeur", False)
    ]
    workload_df = operations.agent_workload(
        spark, small, start=day(-1), end=day(30), agent_id=1
    )
    assert rows(workload_df, "week_start", "bookings") == [(day(-6), 2), (day(29), 1)]


@pytest.mark.parametrize(
    ("user_id", "seen"), [(1, 8), (2, 1), (3, 0), (404, 0), (None, 0)]
)
def test_visible_bookings_depend_on_role_access_list_and_active_flag(
    spark, small, user_id, seen
):
    assert access.visible_bookings(spark, small, user_id=user_id).count() == seen


def test_reference_code_lookup_accepts_any_dataframe_of_codes(spark, small):
    codes_df = create_literal_df(
        spark, [("HE1",), ("HE1",), ("he1 ",), (None,)], "wanted string"
    )
    assert rows(search.find_by_reference_codes(Store(spark, small), codes_df)) == [
        ("HE1", "Hotel", 1, "confirmation_number", 2, day())
    ]


def test_register_views_exposes_tables_reports_and_search_function(spark, small):
    register_views(spark, small)
    expected = {
        "SELECT full_name FROM travelers": [("FAM/ANA",), ("LI/BO",)],
        "SELECT check_in_date, number_of_nights FROM hotel_group_bookings": [
            (day(), -2)
        ],
        "SELECT name, role FROM clients JOIN users ON id = lead_agent_1": [
            ("Zed", "admin")
        ],
        "SELECT count(*) FROM upcoming_bookings JOIN client_summary ON name = client_name": [
            (3,)
        ],
        "SELECT type, id FROM client_bookings(2, DATE '2025-06-01', DATE '2025-06-01')": [
            ("Hotel", 1)
        ],
    }
    assert {query: rows(spark.sql(query)) for query in expected} == expected


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample):
    plan = get_physical_plan(operations.upcoming_bookings(spark, sample))
    for column in ("departure_date", "check_in_date", "ride_date"):
        assert f"GreaterThanOrEqual({column},2025-06-01)" in plan
        assert f"LessThanOrEqual({column},2025-07-01)" in plan
    assert "struct<cid:bigint,client_name:string>" in plan and "remarks" not in plan
    assert (
        get_physical_plan(
            clients.client_bookings(spark, sample, 7, day(), day(9))
        ).count("EqualTo(client_id,7)")
        == 3
    )


def test_traveler_estimates_are_within_tolerance_and_derivable_from_sketches(
    spark, sample, output
):
    exact_counts = run_sql(sample, load_sql("exact_distinct_travelers")).to_pylist()
    expected = [
        (*group, pytest.approx(count, rel=0.05, abs=2))
        for *group, count in map(dict.values, exact_counts)
    ]
    assert (
        rows(estimates.approx_distinct_travelers(spark, sample, output=output))
        == expected
    )
    sketches_df = Store(spark, output)[estimates.TRAVELER_SKETCHES]
    assert rows(estimates.estimate_travelers_per_period(sketches_df)) == expected


def test_fare_percentiles_are_observed_prices_within_rank_tolerance(spark, sample):
    groups = map(dict.values, run_sql(sample, load_sql("sorted_fares")).to_pylist())
    prices_by_group = {(airline, cabin): prices for airline, cabin, prices in groups}
    for airline, cabin, count, min_price, *quantiles, max_price in rows(
        estimates.approx_fare_percentiles(spark, sample)
    ):
        prices = prices_by_group.pop((airline, cabin))
        assert (count, min_price, max_price) == (len(prices), prices[0], prices[-1])
        for probability, price in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(prices, price) + 1, bisect_right(prices, price) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )
    assert not prices_by_group
