"""Streaming ingestion of hotel exports."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, struct

from tourledger.clock import NOW
from tourledger.model.exports import LAYOUTS
from tourledger.model.tables import EXPORT_RECORDS, HOTEL_BOOKINGS
from tourledger.operators.conform import add_generated_column, get_max_key
from tourledger.operators.frames import run_concurrently
from tourledger.operators.lookups import semi_join, filter_to_key_range, anti_join
from tourledger.operators.staging import (
    ACCEPTED,
    NAME_INDEXES,
    deliveries,
    build_target_rows,
    get_rejected_records,
    stage_records,
)
from tourledger.plans.migration.loader import QUARANTINE
from tourledger.sources.files import MaterializedCache, materialize
from tourledger.sources.store import StoreSource
from tourledger.streaming.runner import Feed

_STREAM = "hotel_exports"
_LAYOUT = LAYOUTS["hotel_transient"]
_DEDUP_KEY = [
    "client_id",
    "traveler_id",
    "hotel_name",
    "check_in_date",
    "check_out_date",
    "confirmation_number",
]


def stream_load_hotel_exports(
    spark: SparkSession, source: StoreSource, *, now: datetime = NOW, **options
) -> DataFrame:
    """Append incoming stays not already in the table and return all stays loaded by this stream.

    Stays are deduplicated by client, traveler, hotel, dates and confirmation number. The target
    table serves as the deduplication state, so a stay resent months later is still detected.
    Rejected records are quarantined. The client and traveler name indexes are rebuilt only after
    a write to their source table. Accepts ``Feed`` options.
    """
    feed = Feed(spark, source, EXPORT_RECORDS, **options)
    store = feed.store
    max_key = get_max_key(store, HOTEL_BOOKINGS)
    index_caches = {
        name: MaterializedCache(partial(build_index, store))
        for name, build_index in NAME_INDEXES.items()
    }

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        nonlocal max_key
        pre_batch_store = store.without(batch_label)
        index_loaders = [
            partial(cache.at, store.version(name))
            for name, cache in index_caches.items()
        ]
        (delivery,), *indexes = run_concurrently(
            spark, [partial(deliveries, batch_df, [_LAYOUT]), *index_loaders]
        )
        staged_df = stage_records(
            delivery, pre_batch_store, dict(zip(index_caches, indexes, strict=True))
        )
        staged_df = materialize(staged_df)
        inserts_df = build_target_rows(
            _filter_new_stays(staged_df, pre_batch_store[HOTEL_BOOKINGS.name]),
            delivery,
            max_key,
            now,
        )
        written_df, _ = run_concurrently(
            spark,
            [
                lambda: store.append(HOTEL_BOOKINGS.name, inserts_df, batch_label),
                lambda: store.append(
                    QUARANTINE, get_rejected_records(staged_df), batch_label
                ),
            ],
        )
        max_key = max(
            max_key, get_max_key({HOTEL_BOOKINGS.name: written_df}, HOTEL_BOOKINGS)
        )

    is_hotel_export = col("export_kind") == _LAYOUT.kind
    feed.run(
        _STREAM,
        lambda records_df: records_df.filter(is_hotel_export),
        write_batch,
        {HOTEL_BOOKINGS.name: ()},
    )
    loaded_df = store.read_batches(
        HOTEL_BOOKINGS.name, _STREAM, f"{HOTEL_BOOKINGS.schema}, source_id bigint"
    )
    return add_generated_column(loaded_df, HOTEL_BOOKINGS).select(
        *_DEDUP_KEY, "number_of_nights", "status", "source_id", "hotel_id"
    )


def _filter_new_stays(staged_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the first accepted record, by ``source_id``, for each stay not already stored."""
    accepted_df = staged_df.filter(col("outcome") == ACCEPTED)
    # Semi-join the table to the batch first to avoid shuffling it when the batch is small.
    matched_df = semi_join(
        filter_to_key_range(existing_df, accepted_df, "check_in_date"),
        accepted_df,
        _DEDUP_KEY,
    )
    first_record = min_by(struct(*accepted_df.columns), "source_id").alias("first")
    deduplicated_df = (
        accepted_df.groupBy(*_DEDUP_KEY).agg(first_record).select("first.*")
    )
    return anti_join(deduplicated_df, matched_df, _DEDUP_KEY)
