"""Profile the export files and report the data that a load would drop."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from tourledger.model.exports import HOTEL_HEADERS, LAYOUTS
from tourledger.model.fields import FieldType
from tourledger.operators.cells import (
    explode_cells,
    cell_text,
    summarize_export_files,
    get_parsed_records,
    has_header,
)
from tourledger.operators.frames import compute_once, create_literal_df, union_all
from tourledger.operators.sequences import first_value, over_groups, long_row_number
from tourledger.operators.staging import CELL_PARSERS
from tourledger.sources.export_folder import (
    export_records,
    list_export_files,
    read_export_folder,
)
from tourledger.sources.files import materialize
from tourledger.sources.store import Location, Source, open_tables


def _read_records(
    spark: SparkSession, source: Source, exports: Location | None
) -> DataFrame:
    return export_records(spark, open_tables(spark, source), exports)


def _expected_headers(spark: SparkSession) -> DataFrame:
    """Return each header that a load reads, with the rules of its target column."""
    target_fields = {
        (layout.kind, column.header): layout.table[column.target]
        for layout in LAYOUTS.values()
        for column in layout.columns
    }
    return create_literal_df(
        spark,
        (
            (*key, f.kind.value, f.required, f.default)
            for key, f in target_fields.items()
        ),
        "export_kind string, header_name string, value_type string, required boolean, "
        "default_value string",
    )


def export_folder_cells(spark: SparkSession, folder: Location) -> DataFrame:
    """Return every non-null cell in a folder of CSV files, exactly as written, with its header."""
    cells_df = explode_cells(read_export_folder(spark, folder)).filter(
        "cell_text IS NOT NULL"
    )
    return cells_df.select("file_name", "header_name", "cell_text")


def route_export_folder(
    spark: SparkSession, folder: Location, *, kinds: Sequence[str] = tuple(LAYOUTS)
) -> DataFrame:
    """Report the export kind of each file in a folder, with record counts for the selected kinds.

    Pass a ``RoutedFolder`` to assign kinds with custom rules. ``outcome`` is read, not_chosen or
    unassigned for a file, and missing for a selected kind that has no file. Only files whose
    outcome is read are opened.
    """
    listing_df = list_export_files(spark, folder).select("file_name", "export_kind")
    files_df = materialize(listing_df.distinct())
    kind = col("export_kind")
    outcome = when(kind.isNull(), "unassigned").when(kind.isin(*kinds), "read")
    counts_df = (
        read_export_folder(spark, folder, kinds).groupBy(*files_df.columns).count()
    )
    found_df = files_df.join(counts_df, files_df.columns, "left").select(
        *files_df.columns,
        outcome.otherwise("not_chosen").alias("outcome"),
        when(kind.isin(*kinds), coalesce("count", lit(0))).alias("records_read"),
    )
    kinds_df = create_literal_df(
        spark, [(name,) for name in set(kinds)], "export_kind string"
    )
    missing_df = kinds_df.join(files_df, "export_kind", "left_anti").withColumn(
        "outcome", lit("missing")
    )
    return found_df.unionByName(missing_df, allowMissingColumns=True)


def classify_air_exports(
    spark: SparkSession, source: Source, *, exports: Location | None = None
) -> DataFrame:
    """Flag files delivered as air exports whose headers indicate hotel data."""
    files_df = summarize_export_files(_read_records(spark, source, exports)).filter(
        "export_kind = 'air'"
    )
    matched_hotel_headers = array_intersect(lit(list(HOTEL_HEADERS)), "headers")
    return files_df.select(
        "file_name",
        has_header(*HOTEL_HEADERS).alias("looks_like_hotel"),
        array_join(matched_hotel_headers, ", ").alias("hotel_headers"),
        array_join(F.slice("headers", 1, 10), ", ").alias("first_headers"),
        col("records").alias("record_count"),
    )


def check_export_headers(
    spark: SparkSession, source: Source, *, exports: Location | None = None
) -> DataFrame:
    """Compare each file's headers with those that its load expects.

    A header with no target column is reported as unused. An expected header that the file lacks is
    reported as defaulted, missing_required or missing_optional. A misspelled header produces both
    findings.
    """
    is_known_kind = col("export_kind").isin(*LAYOUTS)
    files_df = summarize_export_files(_read_records(spark, source, exports)).filter(
        is_known_kind
    )
    expected_df = broadcast(_expected_headers(spark))
    unused_df = (
        files_df.withColumn("header_name", explode(array_distinct("headers")))
        .join(expected_df, ["export_kind", "header_name"], "left_anti")
        .withColumn("finding", lit("unused"))
    )
    missing_finding = (
        when(isnotnull("default_value"), "defaulted")
        .when(col("required"), "missing_required")
        .otherwise("missing_optional")
    )
    missing_df = (
        files_df.join(expected_df, "export_kind")
        .filter("NOT array_contains(headers, header_name)")
        .withColumn("finding", missing_finding)
    )
    findings_df = union_all([unused_df, missing_df])
    return findings_df.select(
        "file_name", "export_kind", "header_name", "finding", "default_value"
    )


def profile_export_columns(
    spark: SparkSession, source: Source, *, exports: Location | None = None
) -> DataFrame:
    """Profile each export column: completeness, null markers, cardinality and maximum length."""
    is_empty = coalesce("field_text", lit("")) == ""
    return (
        explode_cells(_read_records(spark, source, exports))
        .groupBy("export_kind", "header_name")
        .agg(
            count("*").alias("records"),
            count_if(is_empty).alias("empty_cells"),
            count_if(~is_empty & isnull("cell_text")).alias("marker_cells"),
            count("cell_text").alias("filled_cells"),
            count_distinct("cell_text").alias("distinct_values"),
            F.max(length("cell_text")).alias("max_length"),
        )
    )


def export_parse_losses(
    spark: SparkSession, source: Source, *, exports: Location | None = None
) -> DataFrame:
    """Find unparseable date, time and numeric values that a load would silently convert to null."""
    kinds = (FieldType.DATE, FieldType.TIME, FieldType.MONEY, FieldType.INT)
    value_type = col("value_type")
    text = col("cell_text")
    typed_headers_df = _expected_headers(spark).filter(
        value_type.isin([kind.value for kind in kinds])
    )
    is_unparseable = coalesce(
        *(
            when(value_type == kind.value, CELL_PARSERS[kind](text).isNull())
            for kind in kinds
        )
    )
    cells_df = explode_cells(_read_records(spark, source, exports)).filter(
        text.isNotNull()
    )
    typed_cells_df = cells_df.join(
        broadcast(typed_headers_df), ["export_kind", "header_name"]
    )
    return (
        compute_once(typed_cells_df, {"is_lost": is_unparseable})
        .filter("is_lost")
        .groupBy("export_kind", "header_name", "cell_text", "value_type")
        .agg(
            count("*").alias("cells"),
            count_distinct("file_name").alias("files"),
            F.min("source_id").alias("first_source_id"),
        )
    )


def repeated_export_records(
    spark: SparkSession, source: Source, *, exports: Location | None = None
) -> DataFrame:
    """Find duplicates of earlier records of the same kind, which a plain load would store twice.

    Records are compared on their non-null cells, so column order, quoting and the choice of null
    marker do not matter. Only a SHA-256 digest of the cells is shuffled.
    """
    non_null_cells = F.filter(
        arrays_zip("headers", "fields"),
        lambda pair: pair["headers"].isNotNull()
        & cell_text(pair["fields"]).isNotNull(),
    )
    digest = unhex(sha2(to_json(sort_array(non_null_cells)), 256)).alias("digest")
    records_df = get_parsed_records(_read_records(spark, source, exports))
    numbered_df = over_groups(
        materialize(records_df.select("source_id", "export_kind", "file_name", digest)),
        ["export_kind", "digest"],
        ["source_id"],
        original=first_value(struct("source_id", "file_name")),
        copy_number=long_row_number(),
    )
    return numbered_df.filter("copy_number > 1").selectExpr(
        "source_id",
        "export_kind",
        "file_name",
        "original.source_id AS first_source_id",
        "original.file_name AS first_file_name",
        "copy_number",
    )
