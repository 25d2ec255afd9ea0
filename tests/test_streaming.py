"""Tests that streaming jobs reach the same state regardless of arrival order or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_audit_entry,
    make_export,
    moment,
    make_traveler,
    make_request,
    rows,
    values,
    write_table,
)
from tourledger import Store
from tourledger.jobs import JOBS_BY_AREA
from tourledger.operators.staging import NAME_INDEXES
from tourledger.plans.migration.loader import QUARANTINE
from tourledger.plans.migration.loads import load_hotel_transient
from tourledger.plans.writes.merges import audit_snapshot_changes
from tourledger.streaming import audit, invoices, stays

IDENTITY_COLUMNS = [
    "client_id",
    "traveler_id",
    "hotel_name",
    "check_in_date",
    "check_out_date",
    "confirmation_number",
]


@pytest.fixture
def deliver(spark, sample, tmp_path, output, fail_once):
    """Run a job on a shuffled sample table split into three files, with one failure and restart."""

    def run(job, table, stopped_before):
        sample_table = pq.read_table(f"{sample}/{table}.parquet")
        shuffled_indices = random.Random(4).sample(
            range(len(sample_table)), len(sample_table)
        )
        landing = tmp_path / "landing"
        landing.mkdir()
        options = {"output": output, "arrivals": landing, "files_per_batch": 1}

        pq.write_table(sample_table.take(shuffled_indices[0::3]), landing / "0.parquet")
        job(spark, sample, **options)
        for part in (1, 2):
            pq.write_table(
                sample_table.take(shuffled_indices[part::3]),
                landing / f"{part}.parquet",
            )
        fail_once(stopped_before)
        with pytest.raises(StreamingQueryException):
            job(spark, sample, **options)
        return job(spark, sample, **options)

    return run


@pytest.mark.parametrize("job", [audit.stream_audit_hourly, audit.stream_user_sessions])
def test_batch_replay_after_write_is_idempotent(
    spark, store_of, tmp_path, output, monkeypatch, job
):
    source, landing = store_of(), tmp_path / "landing"
    entries = [make_audit_entry("invoices", "DELETE", user_id=1)]
    original_upsert = Store.upsert

    def upsert_then_fail(*args):
        monkeypatch.setattr(Store, "upsert", original_upsert)
        original_upsert(*args)
        raise OSError("stopped before the checkpoint")

    write_table(landing / "0.parquet", "audit_log", entries)
    monkeypatch.setattr(Store, "upsert", upsert_then_fail)
    with pytest.raises(StreamingQueryException):
        job(spark, source, output=output, arrivals=landing)
    write_table(landing / "1.parquet", "audit_log", entries)
    assert values(job(spark, source, output=output, arrivals=landing), "deletes") == [2]


def test_stream_on_branch_does_not_treat_inherited_batches_as_its_own(
    spark, store_of, tmp_path, output
):
    source = store_of(
        audit_log=[
            make_audit_entry("air_bookings", "UPDATE", new={"ticket_status": "Voided"})
        ]
    )
    audit.stream_cancellation_notices(spark, source, output=source)
    new_entry = make_audit_entry(
        "chauffeur_bookings", "UPDATE", new={"status": "Cancelled"}, log_id=2
    )
    write_table(tmp_path / "landing" / "0.parquet", "audit_log", [new_entry])
    notices_df = audit.stream_cancellation_notices(
        spark, source, output=output, arrivals=tmp_path / "landing"
    )
    assert rows(notices_df, "booking_type", "client_email") == [
        ("Air", None),
        ("Chauffeur", None),
    ]


def test_logged_cancellation_emits_one_notice_even_after_compaction(spark, store_of):
    cancellation = make_request(
        "hotel_transient_bookings", "UPDATE", 1, status="Cancelled"
    )
    source = store_of(hotel_transient_bookings=[{}], write_requests=[cancellation])

    def run_notice_stream():
        return values(
            audit.stream_cancellation_notices(spark, source, output=source),
            "booking_id",
        )

    assert run_notice_stream() == []
    audit_snapshot_changes(spark, source, output=source)
    assert run_notice_stream() == [1]
    Store(spark, source).compact("audit_log")
    assert run_notice_stream() == [1]


def test_running_stream_processes_newly_appended_batches(spark, store_of, output):
    source = Store(spark, store_of(audit_log=[make_audit_entry("invoices", "DELETE")]))
    output_store = Store(spark, output)

    def wait_for_deletes(expected_count):
        for _ in range(240):
            if audit.HOURLY_CHANGES in output_store:
                hourly_df = output_store.read(
                    audit.HOURLY_CHANGES, ["hour_start", "table_name"]
                )
                if values(hourly_df, "deletes") == [expected_count]:
                    return
            time.sleep(0.5)
        pytest.fail(f"the stream never counted {expected_count} deletes")

    with ThreadPoolExecutor(1) as pool:
        pool.submit(
            audit.stream_audit_hourly, spark, source, output=output, every="1 second"
        )
        try:
            wait_for_deletes(1)
            source.append("audit_log", source["audit_log"], "again")
            wait_for_deletes(2)
        finally:
            for query in spark.streams.active:
                query.stop()


def test_batch_replay_after_incremental_compaction_is_idempotent(
    spark, store_of, tmp_path, output, monkeypatch
):
    source = store_of()
    landing = tmp_path / "landing"
    original_tidy = Store.tidy
    for minute in range(4):
        write_table(
            landing / f"{minute}.parquet",
            "audit_log",
            [make_audit_entry("x", "DELETE", at=minute, user_id=1)],
        )

    def compact_then_fail(store, name, key):
        original_tidy(store, name, key)
        if store.last_label(name, "merged-"):
            monkeypatch.setattr(Store, "tidy", original_tidy)
            raise OSError("stopped before the checkpoint")

    monkeypatch.setattr("tourledger.sources.store._MOST_OPEN_BATCHES", 2)
    monkeypatch.setattr(Store, "tidy", compact_then_fail)
    options = {"output": output, "arrivals": landing, "files_per_batch": 1}
    with pytest.raises(StreamingQueryException):
        audit.stream_user_sessions(spark, source, **options)
    assert values(audit.stream_user_sessions(spark, source, **options), "deletes") == [
        4
    ]


def test_late_event_merges_two_sessions(spark, store_of, tmp_path, output):
    source, landing = store_of(), tmp_path / "landing"

    def ingest_and_get_sessions(*minutes):
        entries = [
            make_audit_entry("invoices", "UPDATE", at=minute, user_id=1)
            for minute in minutes
        ]
        write_table(landing / f"{minutes[0]}.parquet", "audit_log", entries)
        sessions_df = audit.stream_user_sessions(
            spark, source, output=output, arrivals=landing
        )
        return rows(sessions_df, "session_start", "session_end", "entries")

    assert ingest_and_get_sessions(0, 60, 91, None) == [
        (moment(minute), moment(minute), 1) for minute in (0, 60, 91)
    ]
    assert ingest_and_get_sessions(30) == [
        (moment(0), moment(60), 3),
        (moment(91), moment(91), 1),
    ]


def test_streamed_stays_match_deduplicated_batch_load(
    spark, deliver, sample, tmp_path, output
):
    streamed_df = deliver(stays.stream_load_hotel_exports, "export_records", QUARANTINE)
    existing_df = Store(spark, sample)["hotel_transient_bookings"]
    batch_df = load_hotel_transient(spark, sample, output=tmp_path / "batch")

    actual = rows(streamed_df, *IDENTITY_COLUMNS)
    keys = values(streamed_df, "hotel_id")
    assert set(actual) == set(rows(batch_df, *IDENTITY_COLUMNS)) - set(
        rows(existing_df, *IDENTITY_COLUMNS)
    )
    assert len(set(actual)) == len(set(keys)) == len(actual) < batch_df.count()
    assert keys[0] > values(existing_df, "hotel_id")[-1]
    quarantine_dfs = (
        Store(spark, folder)[QUARANTINE] for folder in (output, tmp_path / "batch")
    )
    assert values(next(quarantine_dfs), "source_id") == values(
        next(quarantine_dfs), "source_id"
    )


def test_deduplicates_stays_without_confirmation_number(spark, store_of):
    lines = [
        f"Owls,FAM/ANA,{hotel},6/1/2025,6/1/2025" for hotel in ("Stored", "New", "New")
    ]
    source = store_of(
        client_accounts=[{"client_name": "Owls"}],
        travelers=[make_traveler("Ana", "Fam")],
        hotel_transient_bookings=[{"hotel_name": "Stored"}],
        export_records=make_export(
            "hotel_transient", "Client,Traveler,Hotel Name,C/I Date,C/O Date", *lines
        ),
    )
    assert values(stays.stream_load_hotel_exports(spark, source), "hotel_name") == [
        "New"
    ]


@pytest.mark.parametrize("job", JOBS_BY_AREA["streaming"])
def test_empty_input_returns_empty_result(spark, store_of, tmp_path, job):
    (tmp_path / "landing").mkdir()
    assert job(spark, store_of(), arrivals=tmp_path / "landing").isEmpty()


def test_name_index_is_rebuilt_only_when_its_table_changes(
    spark, store_of, output, tmp_path, monkeypatch
):
    source = store_of(
        client_accounts=[{"client_name": "Owls"}],
        travelers=[make_traveler("Ana", "Fam")],
    )
    same_name_store = Store(
        spark, store_of(travelers=[{**make_traveler("Ana", "Fam"), "traveler_id": 2}])
    )
    for i in range(3):
        line = f"Owls,FAM/ANA,Inn {i},6/1/2025,6/1/2025"
        export_rows = make_export(
            "hotel_transient", "Client,Traveler,Hotel Name,C/I Date,C/O Date", line
        )
        write_table(
            tmp_path / "landing" / f"{i}.parquet", "export_records", export_rows
        )
    built_indexes = []
    for name, build in NAME_INDEXES.items():
        monkeypatch.setitem(
            NAME_INDEXES,
            name,
            lambda t, n=name, b=build: built_indexes.append(n) or b(t),
        )
    # Store.tidy runs between micro-batches, so patch it to add a same-name traveler at that point.
    monkeypatch.setattr(
        Store,
        "tidy",
        lambda store, *_: store.append(
            "travelers", same_name_store["travelers"], "late"
        ),
    )
    options = {"output": output, "arrivals": tmp_path / "landing", "files_per_batch": 1}
    loaded_df = stays.stream_load_hotel_exports(spark, source, **options)
    assert values(loaded_df, "traveler_id") == [1, 2, 2]
    assert sorted(built_indexes) == ["client_accounts", "travelers", "travelers"]
