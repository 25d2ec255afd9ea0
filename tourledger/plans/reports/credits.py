"""Reports on airline credits: balances, eligible flights and ticket exchange history."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    expr,
    first,
    isnull,
    lit,
    upper,
    when,
)

from tourledger.clock import TODAY
from tourledger.functions.derived import currency, sum_or_zero
from tourledger.operators.frames import union_all
from tourledger.operators.graphs import shortest_paths
from tourledger.operators.lookups import lookup_join
from tourledger.sources.files import materialize
from tourledger.sources.store import Source, open_tables


def _is_usable(today: date) -> Column:
    """Check whether a credit has no expiration date or expires on or after ``today``."""
    return isnull("expiration_date") | (col("expiration_date") >= lit(today))


def credit_balances(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Aggregate active credits by traveler, airline and currency, split into usable and expired."""
    is_usable = _is_usable(today)
    return (
        open_tables(spark, source)["passenger_credits"]
        .filter("status = 'Active'")
        .groupBy(
            "traveler_id",
            upper("airline").alias("airline"),
            currency().alias("currency"),
        )
        .agg(
            count_if(is_usable).alias("usable_credits"),
            sum_or_zero(when(is_usable, col("amount"))).alias("usable_amount"),
            count_if(~is_usable).alias("lapsed_credits"),
            sum_or_zero(when(~is_usable, col("amount"))).alias("lapsed_amount"),
            F.min(when(is_usable, col("expiration_date"))).alias("next_expiration"),
        )
    )


def credits_for_upcoming_flights(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Match each usable credit to the traveler's next issued flight on the same airline.

    The flight must depart on or before the credit's expiration date. To avoid a range join, credits
    and flights are aggregated to one row per traveler, airline and day, and a cumulative window
    over that timeline resolves all credits in one pass.
    """
    tables = open_tables(spark, source)
    timeline_keys = ["traveler_id", "airline", "day"]
    credits = (
        tables["passenger_credits"]
        .filter((col("status") == "Active") & _is_usable(today))
        .withColumns({"airline": upper("airline"), "day": col("expiration_date")})
    )
    flights = (
        tables["air_bookings"]
        .filter(
            (col("ticket_status") == "Issued") & (col("departure_date") >= lit(today))
        )
        .selectExpr(
            "traveler_id",
            "upper(segment1_airline) AS airline",
            "departure_date AS day",
            "air_id",
        )
    )
    timeline = (
        union_all([flights, credits.select(*timeline_keys)])
        .groupBy(*timeline_keys)
        .agg(count("air_id").alias("flights"), F.min("air_id").alias("air_id"))
    )
    cumulative_window = Window.partitionBy("traveler_id", "airline").orderBy(
        asc_nulls_last("day")
    )
    flight = expr("if(flights > 0, struct(air_id, day AS departure_date), NULL)")
    eligible_flights = timeline.select(
        *timeline_keys,
        F.sum("flights").over(cumulative_window).alias("fitting_flights"),
        first(flight, ignorenulls=True).over(cumulative_window).alias("earliest"),
    )
    return lookup_join(credits, eligible_flights, timeline_keys).select(
        "credit_id",
        "traveler_id",
        "amount",
        "expiration_date",
        "fitting_flights",
        "earliest.*",
    )


def ticket_exchange_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each original ticket through its used credits to every later ticket they paid for.

    An original ticket was exchanged but was not itself paid for by a credit. ``exchanges`` is the
    shortest path length to the later ticket, and ``is_final`` is true if that ticket was not
    exchanged.
    """
    tables = open_tables(spark, source)
    tickets = tables["air_bookings"]
    used_credits = (
        tables["passenger_credits"]
        .filter("status = 'Used'")
        .selectExpr(
            "mco_ticket_number AS ticket_number",
            "traveler_id",
            "used_for_booking_id AS target",
        )
        .distinct()
        .join(tickets.selectExpr("air_id AS target"), "target", "left_semi")
    )
    exchanged_tickets = tickets.join(used_credits, ["ticket_number", "traveler_id"])
    edges = materialize(
        exchanged_tickets.selectExpr("air_id AS source", "target")
        .filter("source != target")
        .distinct()
    )

    nodes = (
        edges.selectExpr("stack(2, source, true, target, false) AS (air_id, leaves)")
        .groupBy("air_id")
        .agg(F.min("leaves").alias("is_original"), (~F.max("leaves")).alias("is_final"))
    )
    paths = shortest_paths(
        edges, nodes.filter("is_original").selectExpr("air_id AS origin")
    )
    ticket_details = nodes.join(tickets, "air_id").select(
        "air_id", "is_final", "departure_date"
    )
    chains = paths.selectExpr(
        "origin AS original_air_id", "node AS air_id", "int(steps) AS exchanges"
    )
    return lookup_join(chains, ticket_details, ["air_id"], "inner")
