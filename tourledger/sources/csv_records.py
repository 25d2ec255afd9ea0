"""Read raw CSV records in parallel, regardless of file or record size.

Spark's CSV source requires the same header in all files, cannot split files with multiline fields,
and does not preserve the raw record text. This module instead reads files as lines, which is
splittable at any size, and then reassembles the lines into records.

Whether a line starts inside a quoted field depends on all preceding lines. However, each line
either preserves, toggles or unconditionally sets that quote state, and the same holds for a whole
block of lines. The state can therefore be computed in parallel, using one window over the lines of
each block and another over the blocks of each file. Text is shuffled only for blocks that overlap
a multiline quoted field.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    every,
    expr,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    some,
    sort_array,
    struct,
    when,
)

from tourledger.functions.delimited import BYTE_ORDER_MARK, FIELD, QUOTED_TEXT
from tourledger.functions.text import is_full_match
from tourledger.operators.lookups import lookup_join
from tourledger.operators.sequences import over_large_groups, running_sum
from tourledger.sources.files import materialize

_BOM_PREFIX = f"{BYTE_ORDER_MARK}*+"
_ENDS_IN_QUOTES = rf'{_BOM_PREFIX}(?:(?:"{QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT}'
# Matches a complete record, or its prefix up to a line break inside a quoted field.
_WELL_FORMED = rf'{_BOM_PREFIX}(?:{FIELD},)*+(?:{FIELD}\r?|"{QUOTED_TEXT})'
_BLOCK_KEY = ["path", "block"]
_RECORD_COLUMNS = ["path", "source_id", "starts_file", "record_text"]


def parse_csv_records(text_lines: DataFrame) -> DataFrame:
    """Assemble lines from Spark's text source into CSV records.

    Returns ``path``, ``source_id``, ``starts_file`` and ``record_text``, where ``source_id`` is the
    line number across all files in path order. After a quote that is not properly closed, parsing
    resumes at the first line that unambiguously starts a record. The lines up to that point may be
    fragments of the quoted field and must not be accepted as records, so each keeps its trailing
    line feed, which marks it as malformed.
    """
    lines = materialize(_with_quote_flags(text_lines))
    blocks = materialize(_compute_block_offsets(lines))

    def join_block_offsets(condition: str) -> DataFrame:
        return lines.join(blocks.filter(condition), _BLOCK_KEY).withColumns(
            {
                "source_id": expr("lines_before + number - first_number + 1"),
                "starts_file": expr("block = 0 AND number = first_number"),
            }
        )

    single_line = join_block_offsets("NOT has_breaks").withColumn(
        "record_text", _strip_trailing_cr("line")
    )
    if blocks.filter("has_breaks").isEmpty():
        return single_line.select(_RECORD_COLUMNS)
    return single_line.select(_RECORD_COLUMNS).union(
        materialize(_assemble_records(join_block_offsets("has_breaks")))
    )


def _with_quote_flags(text_lines: DataFrame) -> DataFrame:
    """Return each line with its position and its ending quote state for both starting states."""
    line = col("value")
    quote_prefixed = concat(lit('"'), line)
    has_no_quotes = ~line.contains('"')
    lines = text_lines.select(
        line.alias("line"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("number"),
        (~has_no_quotes & is_full_match(line, _WELL_FORMED)).alias("can_begin"),
        (has_no_quotes | is_full_match(quote_prefixed, _WELL_FORMED)).alias(
            "can_continue"
        ),
        (~has_no_quotes & is_full_match(line, _ENDS_IN_QUOTES)).alias("if_outside"),
        (has_no_quotes | is_full_match(quote_prefixed, _ENDS_IN_QUOTES)).alias(
            "stays_open"
        ),
    )
    if_inside = expr("if(can_continue, stays_open, if_outside OR NOT can_begin)")
    return lines.withColumn("if_inside", if_inside).drop("stays_open")


def _block_window() -> WindowSpec:
    return Window.partitionBy(*_BLOCK_KEY).orderBy("number")


def _with_prior_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the net state transition of the preceding lines or blocks; see ``_starts_in_quotes``."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    flip_count = count_if(expr("if_outside AND NOT if_inside")).over(preceding)
    anchor_state = expr("if(if_outside = if_inside, if_outside != flipped, NULL)")
    with_parity = transitions.withColumn("flipped", flip_count % 2 == 1)
    return with_parity.withColumn(
        "anchor", last(anchor_state, ignorenulls=True).over(preceding)
    )


def _starts_in_quotes(initially_quoted: Column | bool) -> Column:
    return coalesce("anchor", lit(initially_quoted)) != col("flipped")


def _ends_in_quotes(initially_quoted: Column | bool) -> Column:
    return when(_starts_in_quotes(initially_quoted), col("if_inside")).otherwise(
        col("if_outside")
    )


def _begins_record(initially_quoted: Column | bool) -> Column:
    return ~_starts_in_quotes(initially_quoted) | expr("can_begin AND NOT can_continue")


def _starts_multiline_group(initially_quoted: Column | bool) -> Column:
    """Return whether the line starts a candidate multiline record."""
    return _begins_record(initially_quoted) & col("if_outside")


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute each block's initial quote state and its line and multiline group offsets."""
    block_sizes = lines.groupBy(*_BLOCK_KEY).agg(
        count("*").alias("lines"), F.min("number").alias("first_number")
    )
    transition_lines = lines.filter("if_outside OR NOT if_inside")
    block_transitions = (
        _with_prior_quote_state(transition_lines, _block_window())
        .groupBy(*_BLOCK_KEY)
        .agg(
            max_by(_ends_in_quotes(False), "number").alias("if_outside"),
            max_by(_ends_in_quotes(True), "number").alias("if_inside"),
            count_if(_starts_multiline_group(False)).alias("runs_outside"),
            count_if(_starts_multiline_group(True)).alias("runs_inside"),
        )
    )
    noop_transition = {
        "if_outside": False,
        "if_inside": True,
        "runs_outside": 0,
        "runs_inside": 0,
    }
    file_window = Window.partitionBy("path").orderBy("block")
    group_count = expr("if(entered_inside, runs_inside, runs_outside)")
    block_states = (
        _with_prior_quote_state(
            block_sizes.join(block_transitions, _BLOCK_KEY, "left").fillna(
                noop_transition
            ),
            file_window,
        )
        .withColumn("entered_inside", _starts_in_quotes(False))
        .withColumns(
            {
                "runs_before": F.sum(group_count).over(file_window) - group_count,
                "folder": lit(0),
            }
        )
    )
    running_totals = over_large_groups(
        block_states, ["folder"], _BLOCK_KEY, through=running_sum(col("lines"))
    )
    return running_totals.selectExpr(
        *_BLOCK_KEY,
        "first_number",
        "entered_inside",
        "runs_before",
        "through - lines AS lines_before",
        "entered_inside OR runs_outside > 0 AS has_breaks",
    )


def _strip_trailing_cr(text: Column | str) -> Column:
    return regexp_replace(text, r"\r\z", "")


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Return one row per record, checking flags first so malformed groups are never collected."""
    initially_quoted = col("entered_inside")
    begins_record = _begins_record(initially_quoted)
    ends_in_quotes = _ends_in_quotes(initially_quoted)
    flagged = _with_prior_quote_state(lines, _block_window()).select(
        "path",
        "source_id",
        "starts_file",
        "line",
        (
            col("runs_before")
            + count_if(_starts_multiline_group(initially_quoted)).over(_block_window())
        ).alias("run"),
        (ends_in_quotes | ~begins_record).alias("in_run"),
        (~ends_in_quotes).alias("closes"),
        when(begins_record, col("can_begin"))
        .otherwise(col("can_continue"))
        .alias("fits"),
    )
    group_keys = ["path", "run"]
    fragments = flagged.filter("in_run")
    group_validity = fragments.groupBy(*group_keys).agg(
        (every("fits") & some("closes")).alias("is_record")
    )
    classified = lookup_join(fragments, group_validity, group_keys, "inner")
    sorted_lines = sort_array(collect_list(struct("source_id", "line")))
    multiline = (
        classified.filter("is_record")
        .groupBy(*group_keys)
        .agg(
            F.min("source_id").alias("source_id"),
            some("starts_file").alias("starts_file"),
            _strip_trailing_cr(array_join(sorted_lines["line"], "\n")).alias(
                "record_text"
            ),
        )
    )
    malformed = classified.filter("NOT is_record").withColumn(
        "record_text", concat("line", lit("\n"))
    )
    single_line = flagged.filter("NOT in_run").withColumn(
        "record_text", _strip_trailing_cr("line")
    )
    return (
        single_line.select(_RECORD_COLUMNS)
        .union(multiline.select(_RECORD_COLUMNS))
        .union(malformed.select(_RECORD_COLUMNS))
    )
