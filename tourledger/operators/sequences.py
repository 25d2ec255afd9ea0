"""Skew-tolerant window functions, for tables where one group holds a large share of the rows.

A window sends each group to a single task. Here a hot group is range-partitioned into ordered
slices instead. The window runs within each slice, and the carry-over from the other slices (the
running sum, the last value) is computed from one summary row per slice and applied afterwards.
The result is the same as with a regular window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    first,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tourledger.operators.lookups import lookup_join
from tourledger.sources.files import materialize

# Session config: groups with at most this many rows are not worth slicing.
HOT_GROUP_ROWS_CONF = "spark.tourledger.hotGroupRows"
_DEFAULT_HOT_GROUP_ROWS = 20_000
_NUM_BUCKETS = 2048
_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be computed per slice.

    ``within`` applies the function to a slice's rows, and ``summary`` aggregates a slice to one
    value, given the sort key. ``carry`` derives a carry-over value from the summaries of the other
    slices, which ``combine`` merges with the slice's own result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_sum(value: Column) -> WindowMeasure:
    """Compute the running sum of a non-null column, including the current row."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda order: F.sum(value),
        carry=lambda sums, window: F.sum(sums).over(_preceding_frame(window)),
        combine=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def long_row_number() -> WindowMeasure:
    """Number the rows in each group from 1. Unlike ``row_number``, this is not limited to 2**31."""
    return running_sum(lit(1))


def first_value(value: Column) -> WindowMeasure:
    """Get the value of a non-null column from the first row of the group."""
    return WindowMeasure(
        within=lambda window: first(value).over(_cumulative_frame(window)),
        summary=lambda order: min_by(value, order),
        carry=lambda firsts, window: first(firsts).over(_cumulative_frame(window)),
        combine=lambda local, carry: coalesce(carry, local),
    )


def previous_non_null(value: Column) -> WindowMeasure:
    """Get the last non-null value before the current row."""
    return WindowMeasure(
        within=lambda window: last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=lambda order: max_by(value, when(value.isNotNull(), order)),
        carry=lambda lasts, window: last(lasts, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=coalesce,
    )


def next_value(value: Column) -> WindowMeasure:
    """Get the value of a non-null column from the next row, or null for the group's last row."""
    return WindowMeasure(
        within=lambda window: lead(value).over(window),
        summary=lambda order: min_by(value, order),
        carry=lambda firsts, window: lead(firsts).over(window),
        combine=coalesce,
    )


def over_groups(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add the measures, computed per group in ascending ``order``, which must have no ties.

    A single counting pass detects hot groups. Only those are sliced; the rest use a regular window.
    """
    bucket = pmod(xxhash64(*group), lit(_NUM_BUCKETS))
    hot_buckets = _find_hot_buckets(rows, bucket)
    if not hot_buckets:
        return _apply_window_measures(rows, group, order, measures)
    is_hot = bucket.isin(hot_buckets)
    non_skewed_df = _apply_window_measures(rows.filter(~is_hot), group, order, measures)
    return non_skewed_df.unionByName(
        over_large_groups(rows.filter(is_hot), group, order, **measures)
    )


def over_large_groups(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add the measures as ``over_groups`` does, for a few groups that are all known to be large."""
    # Range bounds come from a sample, so materialize the slices before reading them twice.
    partitioned_df = rows.repartitionByRange(*group, *order)
    sliced_df = materialize(
        partitioned_df.withColumn(_SLICE_COLUMN, spark_partition_id())
    )
    slice_keys = [*group, _SLICE_COLUMN]
    sort_key = struct(*order)
    summary_df = sliced_df.groupBy(*slice_keys).agg(
        *(measure.summary(sort_key).alias(name) for name, measure in measures.items())
    )

    group_window = Window.partitionBy(*group)
    carry_window = group_window.orderBy(_SLICE_COLUMN)
    carry_cols = {name: f"_carried_{name}" for name in measures}
    carry_df = summary_df.select(
        *slice_keys,
        count("*").over(group_window).alias("_slices"),
        *(
            m.carry(col(name), carry_window).alias(carry_cols[name])
            for name, m in measures.items()
        ),
    )
    # Only a partition's first and last groups can span partitions: at most two rows per partition.
    carry_df = broadcast(carry_df.filter("_slices > 1").drop("_slices"))

    combined_cols = {
        name: m.combine(col(name), col(carry_cols[name]))
        for name, m in measures.items()
    }
    joined_df = lookup_join(
        _apply_window_measures(sliced_df, slice_keys, order, measures),
        carry_df,
        slice_keys,
    )
    return joined_df.withColumns(combined_cols).drop(
        _SLICE_COLUMN, *carry_cols.values()
    )


def _apply_window_measures(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*order)
    return rows.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )


def _find_hot_buckets(rows: DataFrame, bucket: Column) -> list[int]:
    """Return the hash buckets with more rows than the per-task average and the configured minimum.

    Counting a fixed number of buckets instead of groups keeps the shuffle and the result small.
    """
    conf = rows.sparkSession.conf
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    num_tasks = min(int(conf.get("spark.sql.shuffle.partitions")), _NUM_BUCKETS // 2)
    min_threshold = int(conf.get(HOT_GROUP_ROWS_CONF, str(_DEFAULT_HOT_GROUP_ROWS)))
    threshold = max(min_threshold, sum(bucket_sizes.values()) / num_tasks)
    return [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
