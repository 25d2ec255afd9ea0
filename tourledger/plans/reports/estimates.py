"""Approximate aggregations using sketches whose size does not grow with the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    upper,
)

from tourledger.operators.bookings import get_active_bookings
from tourledger.operators.filters import format_month
from tourledger.sources.store import (
    Location,
    Source,
    StoreSource,
    open_store,
    open_tables,
)

TRAVELER_SKETCHES = "monthly_traveler_sketches"
# 2**14 registers give a standard error below 1 percent in at most 16 KB.
_SKETCH_BITS = 14
_QUANTILES = {"p50_price": 0.5, "p90_price": 0.9, "p99_price": 0.99}


def approx_distinct_travelers(
    spark: SparkSession, source: StoreSource, *, output: Location | None = None
) -> DataFrame:
    """Estimate distinct travelers per month, per year and overall, by booking type.

    One HyperLogLog sketch per type and month is written to ``monthly_traveler_sketches``. These are
    merged for longer periods and for the type ``All`` without rescanning the bookings.
    """
    store = open_store(spark, source, output)
    monthly_sketches = (
        get_active_bookings(store, "service_date", "traveler_id")
        .filter("service_date IS NOT NULL AND traveler_id IS NOT NULL")
        .groupBy("booking_type", format_month("service_date").alias("month"))
        .agg(
            count("*").alias("bookings"),
            hll_sketch_agg("traveler_id", _SKETCH_BITS).alias("travelers"),
        )
    )
    return estimate_travelers_per_period(
        store.replace(TRAVELER_SKETCHES, monthly_sketches)
    )


def estimate_travelers_per_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into estimates for each month, each year and all time."""
    return (
        sketches.withColumn("booking_type", expr("explode(array(booking_type, 'All'))"))
        .withColumn("period", expr("explode(array(month, left(month, 4), 'all'))"))
        .groupBy("booking_type", "period")
        .agg(
            F.sum("bookings").alias("bookings"),
            hll_sketch_estimate(hll_union_agg("travelers")).alias("travelers_estimate"),
        )
    )


def approx_fare_percentiles(
    spark: SparkSession, source: Source, *, accuracy: int = 1000
) -> DataFrame:
    """Estimate ticket price percentiles per airline and cabin, as benchmarks for quoting.

    Each percentile is an actual ticket price, with a relative rank error of at most
    ``1 / accuracy``.
    """
    columns = ("segment1_airline", "class_of_service", "ticket_price")
    quantiles = percentile_approx("ticket_price", list(_QUANTILES.values()), accuracy)
    return (
        get_active_bookings(open_tables(spark, source), *columns, types=["Air"])
        .filter("ticket_price > 0")
        .groupBy(upper("segment1_airline").alias("airline"), "class_of_service")
        .agg(
            count("*").alias("tickets"),
            F.min("ticket_price").alias("min_price"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
            F.max("ticket_price").alias("max_price"),
        )
    )
