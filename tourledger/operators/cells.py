"""Parse raw export records into cells.

Each record is parsed against its own header line, so files that reorder, omit or add columns can be
processed together. Many records share a header line, so each distinct one is parsed and indexed
only once, and records then look up their fields by position.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    count,
    exists,
    get,
    inline,
    isnull,
    min_by,
    size,
    transform,
    when,
)

from tourledger.functions.delimited import csv_fields, header_names
from tourledger.functions.text import string_array
from tourledger.model.exports import NULL_MARKERS
from tourledger.operators.frames import compute_once
from tourledger.sources.files import materialize

MALFORMED = "malformed"
BLANK = "blank"
FILLED = "filled"


def with_parsed_cells(
    records: DataFrame,
    selected_headers: Sequence[str] = (),
    header_lines: DataFrame | None = None,
    **facts: Column,
) -> DataFrame:
    """Add ``headers``, the raw ``fields``, the ``cells`` for ``selected_headers``, and ``state``.

    A record is malformed if it or its header line is invalid CSV, or it has more fields than
    headers. It is blank if all its cells are null, and filled otherwise. For duplicate headers, the
    first is kept and the rest become null. ``facts`` are extra columns derived only from ``headers``.

    Pass the distinct ``header_lines`` if they are already materialized. Materializing lets Spark
    determine their size and broadcast them only if they are small enough.
    """
    if header_lines is None:
        header_lines = materialize(records.select("header_line").distinct())
    joined_df = records.join(
        _parse_header_lines(header_lines, selected_headers, facts),
        "header_line",
        "left",
    )
    fields = col("fields")
    text = col("record_text")
    is_invalid = isnull("_width") | (text.isNotNull() & fields.isNull())
    state = (
        when(is_invalid | (size(fields) > col("_width")), MALFORMED)
        .when(exists("_named", lambda i: cell_text(get(fields, i)).isNotNull()), FILLED)
        .otherwise(BLANK)
    )
    cells = transform("_wanted", lambda i: cell_text(get(fields, i)))
    parsed_df = compute_once(joined_df, {"fields": csv_fields(text)})
    return parsed_df.withColumns({"state": state, "cells": cells}).drop(
        "_width", "_named", "_wanted"
    )


def get_parsed_records(
    records: DataFrame, selected_headers: Sequence[str] = ()
) -> DataFrame:
    """Apply ``with_parsed_cells`` and drop blank and malformed records."""
    return with_parsed_cells(records, selected_headers).filter(col("state") == FILLED)


def cell_text(field: Column, null_markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace empty strings and exact matches of a null marker with null."""
    return when(~field.isin("", *null_markers), field)


def has_header(*headers: str) -> Column:
    """Check whether the ``headers`` column contains any of the given headers."""
    return arrays_overlap("headers", string_array(headers)).eqNullSafe(True)


def map_columns(
    records: DataFrame, mapping: Mapping[str, str], *passthrough: str
) -> DataFrame:
    """Project filled records to the ``passthrough`` columns, then the mapped string columns.

    ``mapping`` maps each output column name to its source header.
    """
    cell_exprs = (f"cells[{i}] AS {name}" for i, name in enumerate(mapping))
    return get_parsed_records(records, list(mapping.values())).selectExpr(
        *passthrough, *cell_exprs
    )


def explode_cells(records: DataFrame) -> DataFrame:
    """Return one row per filled record and distinct header.

    Each row has the record's identifiers, ``header_name``, raw ``field_text`` and ``cell_text``.
    """
    pairs = inline(arrays_zip("headers", "fields")).alias("header_name", "field_text")
    return (
        get_parsed_records(records)
        .select("source_id", "file_name", "export_kind", pairs)
        .filter("header_name IS NOT NULL")
        .withColumn("cell_text", cell_text(col("field_text")))
    )


def summarize_export_files(records: DataFrame) -> DataFrame:
    """Return each file's record count and its first record's ``export_kind`` and ``headers``."""
    variants_df = records.groupBy("file_name", "export_kind", "header_line").agg(
        F.min("source_id").alias("first_id"), count("*").alias("records")
    )
    files_df = variants_df.groupBy("file_name").agg(
        min_by("export_kind", "first_id").alias("export_kind"),
        min_by("header_line", "first_id").alias("header_line"),
        F.sum("records").alias("records"),
    )
    headers = coalesce(header_names(col("header_line")), string_array([]))
    return compute_once(files_df, {"headers": headers}).drop("header_line")


def _parse_header_lines(
    df: DataFrame, selected_headers: Sequence[str], facts: Mapping[str, Column]
) -> DataFrame:
    """Parse each header line and add the positions of its distinct and selected headers."""

    def find_index(header: Column) -> Column:
        return array_position("headers", header).cast("int") - 1

    return df.withColumn("headers", header_names(col("header_line"))).withColumns(
        {
            "headers": transform(
                "headers", lambda name, i: when(find_index(name) == i, name)
            ),
            "_width": array_size("headers"),
            "_named": transform(array_distinct("headers"), find_index),
            "_wanted": transform(string_array(selected_headers), find_index),
            **facts,
        }
    )
