"""Stage export records: clean cells, resolve names and validate against the target's constraints."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, md5, unhex, upper, when

from tourledger.functions.parsing import (
    int_text,
    money_text,
    parse_date,
    parse_flag,
    parse_time,
)
from tourledger.functions.text import clean_email, clean_name
from tourledger.model.exports import CleaningRule, ExportLayout
from tourledger.model.fields import Field, FieldType
from tourledger.model.tables import CLIENTS, EXPORT_RECORDS, TRAVELERS
from tourledger.operators.cells import (
    BLANK,
    FILLED,
    MALFORMED,
    has_header,
    with_parsed_cells,
)
from tourledger.operators.conform import conform_to_schema
from tourledger.operators.constraints import (
    WHOLE_ROW,
    add_reasons,
    check_unique,
    build_column_reasons,
    build_reasons,
)
from tourledger.operators.frames import compute_once
from tourledger.operators.lookups import client_index, resolve_name, traveler_index
from tourledger.sources.files import materialize
from tourledger.sources.store import Tables, checksum, read_table

SKIPPED = "skipped"
REJECTED = "rejected"
ACCEPTED = "accepted"

# Cell parsers by target column type. Numbers remain strings until they are validated.
CELL_PARSERS = {
    FieldType.DATE: parse_date,
    FieldType.TIME: parse_time,
    FieldType.MONEY: money_text,
    FieldType.INT: int_text,
    FieldType.BOOLEAN: parse_flag,
}
# Builders for the name lookup indexes, keyed by referenced table.
NAME_INDEXES = {CLIENTS.name: client_index, TRAVELERS.name: traveler_index}
# Columns that trace a loaded row to its source record, even if a later run renumbers the files.
LINEAGE_COLUMNS = ["source_file", "source_content"]
_CLEANERS = {
    CleaningRule.NAME: clean_name,
    CleaningRule.EMAIL: clean_email,
    CleaningRule.CODE: upper,
}


@dataclass(frozen=True, eq=False)
class ExportBatch:
    """The records of one export kind, with a deterministic ``label`` derived from their content."""

    layout: ExportLayout
    records: DataFrame
    header_lines: DataFrame
    label: str
    size: int = 0
    first_source_id: int = 0


def batch_label_prefix(layout: ExportLayout) -> str:
    """Return the label prefix shared by all batches loaded from this export kind."""
    return f"load-{layout.kind}-"


def record_content_hash() -> Column:
    """Return the MD5 hash of a record's header and text."""
    return unhex(md5(concat_ws("\n", "header_line", "record_text")))


def with_lineage(records: DataFrame) -> DataFrame:
    """Add ``LINEAGE_COLUMNS`` to export records, matching the rows loaded from them."""
    return records.withColumns(
        dict(
            zip(LINEAGE_COLUMNS, [col("file_name"), record_content_hash()], strict=True)
        )
    )


def deliveries(
    records: DataFrame, layouts: Sequence[ExportLayout]
) -> list[ExportBatch]:
    """Build one batch per layout, computing counts, labels and header lines in a single scan."""
    kind = col("export_kind")
    header_stats_df = materialize(
        records.filter(kind.isin([layout.kind for layout in layouts]))
        .groupBy(kind, "header_line")
        .agg(
            checksum("file_name", "header_line", "record_text").alias("checksum"),
            count("*").alias("size"),
            F.min("source_id").alias("first_id"),
        )
    )
    kind_stats_df = header_stats_df.groupBy(kind).agg(
        F.sum("checksum"), F.sum("size"), F.min("first_id")
    )
    stats_by_kind = {name: stats for name, *stats in kind_stats_df.collect()}

    def build_batch(layout: ExportLayout) -> ExportBatch:
        batch_checksum, *stats = stats_by_kind.get(layout.kind, ["none"])
        matches_kind = kind == layout.kind
        header_lines_df = header_stats_df.filter(matches_kind).select("header_line")
        label = f"{batch_label_prefix(layout)}{batch_checksum}"
        return ExportBatch(
            layout, records.filter(matches_kind), header_lines_df, label, *stats
        )

    return [build_batch(layout) for layout in layouts]


def get_loaded_fields(layout: ExportLayout) -> list[Field]:
    """Return the target fields that a load populates. The others take their defaults."""
    field_names = {
        "client_id",
        *layout.constants,
        *(column.target for column in layout.columns),
    }
    return [field for field in layout.table.fields if field.name in field_names]


def stage_records(
    batch: ExportBatch, tables: Tables, indexes: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Validate a batch and return one row per record with its values, ``outcome`` and ``reasons``.

    The outcome is the first that applies: skipped (the header indicates another kind of data),
    blank, rejected (see ``reasons``) or accepted. Only rejected records keep their raw text; all
    have a hash of it in ``content``. ``indexes`` holds any prebuilt indexes from ``NAME_INDEXES``.
    """
    layout, table = batch.layout, batch.layout.table
    resolved_df = _resolve_names(_read_cells(batch), layout, tables, indexes or {})

    state = col("state")
    violations = (
        when(col("is_foreign"), None)
        .when(state == FILLED, build_column_reasons(get_loaded_fields(layout)))
        .when(state == MALFORMED, build_reasons({WHOLE_ROW: lit(MALFORMED)}))
    )
    checked_df = compute_once(resolved_df, {"reasons": violations})
    if table.unique_fields:
        checked_df = materialize(checked_df)
        valid_df = checked_df.filter(F.size("reasons") == 0)
        duplicates_df = check_unique(
            valid_df, table.unique_fields, ["source_id"], read_table(tables, table)
        )
        checked_df = add_reasons(checked_df, duplicates_df, "source_id")

    is_rejected = F.size("reasons") > 0
    outcome = (
        when(col("is_foreign"), SKIPPED)
        .when(state == BLANK, BLANK)
        .when(is_rejected, REJECTED)
        .otherwise(ACCEPTED)
    )
    raw_cols = {
        name: when(is_rejected, col(name)) for name in ("header_line", "record_text")
    }
    content_hash = record_content_hash()
    return checked_df.withColumns(
        {"outcome": outcome, "content": content_hash, **raw_cols}
    ).drop("is_foreign")


def build_target_rows(
    staged_df: DataFrame, batch: ExportBatch, last_key: int, now: datetime
) -> DataFrame:
    """Convert accepted records to target table rows, with surrogate keys, defaults and lineage.

    Each key is the record's ``source_id`` offset to start after ``last_key``. This avoids a sort
    and is deterministic across retries, but leaves a gap for each record that is not loaded.
    """
    layout = batch.layout
    accepted_df = staged_df.filter(col("outcome") == ACCEPTED).selectExpr(
        f"source_id - {batch.first_source_id} + {last_key + 1} AS {layout.table.key}",
        *(field.name for field in get_loaded_fields(layout)),
        "source_id",
        "file_name AS source_file",
        "content AS source_content",
    )
    return conform_to_schema(accepted_df, layout.table, now)


def get_rejected_records(staged_df: DataFrame) -> DataFrame:
    """Return the raw rejected records with their rejection reasons."""
    return staged_df.filter(col("outcome") == REJECTED).select(
        *EXPORT_RECORDS.columns, "reasons"
    )


def _read_cells(batch: ExportBatch) -> DataFrame:
    """Parse records into one cleaned column per target field. Foreign keys still hold names."""
    layout = batch.layout
    header_flags = {"is_foreign": has_header(*layout.foreign_headers)}
    value_cols = {name: lit(value) for name, value in layout.constants.items()}
    passthrough_exprs = []
    for index, column in enumerate(layout.columns):
        field = layout.table[column.target]
        parser = _CLEANERS.get(column.cleaning) or CELL_PARSERS.get(field.kind)
        if parser is None and field.default is None:
            passthrough_exprs.append(f"cells[{index}] AS {field.name}")
            continue
        text = col("cells")[index]
        if field.default is not None:
            header_flags[f"has_{field.name}"] = has_header(column.header)
            text = when(col(f"has_{field.name}"), text).otherwise(field.default)
        value_cols[field.name] = parser(text) if parser else text

    headers = [column.header for column in layout.columns]
    parsed_df = with_parsed_cells(
        batch.records, headers, batch.header_lines, **header_flags
    )
    return compute_once(parsed_df, value_cols).selectExpr(
        *EXPORT_RECORDS.columns, "state", "is_foreign", *passthrough_exprs, *value_cols
    )


def _resolve_names(
    df: DataFrame,
    layout: ExportLayout,
    tables: Tables,
    indexes: Mapping[str, DataFrame],
) -> DataFrame:
    def get_index(parent: str) -> DataFrame:
        return indexes[parent] if parent in indexes else NAME_INDEXES[parent](tables)

    foreign_keys = {
        layout.table[column.target].parent: column.target for column in layout.columns
    }
    client_col = foreign_keys.get(CLIENTS.name)
    traveler_col = foreign_keys.get(TRAVELERS.name)
    if client_col:
        df = df.withColumnRenamed(client_col, "_client")
        df = resolve_name(df, get_index(CLIENTS.name), "_client")
    if traveler_col:
        df = df.withColumnRenamed(traveler_col, "_traveler")
        df = resolve_name(df, get_index(TRAVELERS.name), "_traveler")
        df = df.withColumnRenamed("traveler_id", traveler_col)
        if not client_col:
            df = df.withColumnRenamed("traveler_client_id", "client_id")
    return df.drop("_client", "_traveler", "traveler_client_id")
