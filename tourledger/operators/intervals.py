"""Interval overlap detection and sessionization."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    floor,
    lit,
    log,
    pmod,
    sequence,
    struct,
    unix_date,
    unix_micros,
)

_BIN_GROWTH_FACTOR = 8


def find_overlapping_pairs(
    df: DataFrame, group_col: str, key: str, start: str, end: str
) -> DataFrame:
    """Find pairs of overlapping date intervals within each group; ``end`` is exclusive.

    The result has ``group_col`` and the two rows as structs ``earlier`` and ``later``. Two
    intervals overlap if and only if one starts within the other, which allows a binned range join:
    each interval is exploded into bins sized for its length and joined to the intervals that start
    in those bins. An interval covers at most nine bins regardless of its length, and large groups
    are spread across bins instead of being compared pairwise.
    """
    intervals = df.filter(col(end) > col(start))
    width = F.pow(
        _BIN_GROWTH_FACTOR, floor(log(float(_BIN_GROWTH_FACTOR), datediff(end, start)))
    )
    # Bin widths are powers of eight, so there are only a few to collect.
    widths = [int(row[0]) for row in intervals.select(width).distinct().collect()]

    def get_bin_index(date_col: Column | str) -> Column:
        return floor(unix_date(date_col) / col("_width"))

    row_struct = struct(*df.columns)
    join_keys = [group_col, "_width", "_cell"]
    bins = (
        intervals.withColumn("_width", width.cast("bigint"))
        .withColumn(
            "_cell",
            explode(sequence(get_bin_index(start), get_bin_index(date_sub(end, 1)))),
        )
        .select(*join_keys, row_struct.alias("earlier"))
    )
    start_bins = (
        intervals.withColumn("_width", explode(lit(widths).cast("array<bigint>")))
        .withColumn("_cell", get_bin_index(start))
        .select(*join_keys, row_struct.alias("later"))
    )
    in_order = f"(earlier.{start}, earlier.{key}) < (later.{start}, later.{key})"
    overlaps = bins.join(start_bins, join_keys).filter(
        f"{in_order} AND later.{start} < earlier.{end}"
    )
    return overlaps.drop("_width", "_cell")


def merge_sessions(
    intervals: DataFrame, group_col: str, gap: timedelta, count_cols: Sequence[str]
) -> DataFrame:
    """Merge each group's intervals (``session_start`` to ``session_end``) at most ``gap`` apart.

    A single event is a zero-length interval, and the result can be merged again with later
    intervals. Intervals that start in the same time bin of width ``gap`` always merge, so they are
    pre-aggregated. The window then processes one row per bin, however large the group is.
    """
    gap_micros = gap // timedelta(microseconds=1)
    agg_exprs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(F.sum(name).alias(name) for name in count_cols),
    ]
    start = unix_micros("session_start")
    binned = intervals.groupBy(group_col, start - pmod(start, lit(gap_micros))).agg(
        *agg_exprs
    )

    window = Window.partitionBy(group_col).orderBy("session_start")
    max_prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        binned.withColumn(
            "_after_pause", start - unix_micros(max_prev_end) > gap_micros
        )
        .withColumn("_session", count_if("_after_pause").over(window))
        .groupBy(group_col, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )
