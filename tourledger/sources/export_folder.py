"""Read and write CSV export folders as ``export_records`` rows."""

import logging
import os
import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    format_string,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    sha2,
    struct,
    substring,
    to_json,
    url_decode,
    when,
)

from tourledger.functions.text import is_full_match, sql_string
from tourledger.model.exports import LAYOUTS
from tourledger.model.tables import EXPORT_RECORDS
from tourledger.operators.frames import create_literal_df
from tourledger.sources.csv_records import parse_csv_records
from tourledger.sources.files import exists, materialize
from tourledger.sources.store import Location, Tables

log = logging.getLogger(__name__)

_RECORDS_PER_PART = 100_000
# On local disk, Hadoop writes a sidecar checksum per file and fails to read the file once edited.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_MANIFEST = "_manifest/files"
_MANIFEST_SCHEMA = "file string, original_name string, original_kind string"


@dataclass(frozen=True)
class RoutedFolder(os.PathLike):
    """An export folder with routing rules that assign export kinds to files.

    ``rules`` is an ordered mapping of patterns to kinds. Patterns are case-sensitive, must match
    the full file name and support the ``*`` wildcard; the first match wins. Can be passed to any
    job that accepts an export folder.
    """

    folder: Location
    rules: Mapping[str, str]

    def __fspath__(self) -> str:
        return os.fspath(self.folder)


def export_records(
    spark: SparkSession,
    tables: Tables,
    exports: Location | None,
    kinds: Collection[str] | None = None,
) -> DataFrame:
    """Load records from the CSV folder ``exports`` if given, else the ``export_records`` table.

    When reading a folder, ``kinds`` limits which export kinds are read; other files are not opened.
    """
    return (
        read_export_folder(spark, exports, kinds)
        if exports
        else tables[EXPORT_RECORDS.name]
    )


def list_export_files(spark: SparkSession, folder: Location) -> DataFrame:
    """List ``path``, ``file_name``, ``export_kind`` and ``exported_at`` without opening the files.

    A ``RoutedFolder`` uses its routing rules. Otherwise the kind is inferred from the parent folder
    (``air/may.csv``) or the file name prefix (``air-may.csv``). It is null if nothing matches.
    """
    files = spark.read.load(
        os.fspath(folder), "binaryFile", recursiveFileLookup=True
    ).selectExpr("_metadata.file_path AS path", "modificationTime AS exported_at")
    manifest_path = f"{os.fspath(folder)}/{_MANIFEST}"
    manifest = (
        spark.read.json(manifest_path, _MANIFEST_SCHEMA)
        if exists(spark, manifest_path)
        else create_literal_df(spark, [], _MANIFEST_SCHEMA)
    )
    named_files = (
        files.withColumn("file", _extract_from_path("/file=([^/]+)~[^/]+/[^/]+$"))
        .join(manifest, "file", "left")
        .withColumn(
            "file_name", coalesce("original_name", _extract_from_path("([^/]+)$"))
        )
    )
    return named_files.select(
        "path", "file_name", _export_kind(folder).alias("export_kind"), "exported_at"
    )


def read_export_folder(
    spark: SparkSession, folder: Location, kinds: Collection[str] | None = None
) -> DataFrame:
    """Read the UTF-8 CSV files under a folder as raw records, each with its file's header line.

    If ``kinds`` is given, only files of those kinds are opened. Files without a kind are logged,
    and are read as ``unknown`` if ``kinds`` is omitted. See ``parse_csv_records`` for line
    numbering and the handling of malformed quotes.
    """
    files = materialize(
        list_export_files(spark, folder).fillna({"export_kind": "unknown"})
    )
    # Safe to collect: this is no larger than Spark's own file index for the folder.
    listing = files.select("path", "file_name", "export_kind").collect()
    if unassigned := sorted(
        {file.file_name for file in listing if file.export_kind == "unknown"}
    ):
        log.warning(
            "%d files have no kind and will not be loaded: %.500s",
            len(unassigned),
            unassigned,
        )

    lines = spark.read.text(os.fspath(folder), lineSep="\n", recursiveFileLookup=True)
    if kinds is not None:
        selected_paths = [
            sql_string(file.path) for file in listing if file.export_kind in kinds
        ]
        lines = lines.filter(
            f"_metadata.file_path IN ({', '.join(selected_paths) or 'NULL'})"
        )
    records = parse_csv_records(lines)
    headers = records.filter("starts_file").selectExpr(
        "path", "record_text AS header_line"
    )
    file_info = materialize(files.join(headers, "path"))
    return (
        records.filter("NOT starts_file")
        .join(file_info, "path")
        .select(EXPORT_RECORDS.columns)
    )


def write_export_folder(records: DataFrame, folder: Location) -> None:
    """Write records verbatim as CSV to a new folder that ``read_export_folder`` can read back.

    Each combination of file and header line gets a partition
    ``export_kind=<kind>/file=<name>~<part>``. Large files are split into parts, each starting with
    the header. Names are truncated and sanitized for portability; a manifest records the originals.
    """

    def sanitize_name(column: str) -> Column:
        return regexp_replace(left(column, lit(60)), r"[^\w.-]", "_")

    name_hash = left(sha2(to_json(struct("export_kind", "file_name")), 256), lit(24))
    file_id = concat_ws("-", sanitize_name("file_name"), name_hash)
    header_hash = substring(sha2("header_line", 256), 1, 16)
    part_number = expr(f"source_id div {_RECORDS_PER_PART}")
    lines = records.select(
        sanitize_name("export_kind").alias("export_kind"),
        format_string("%s~%014d-%s", file_id, part_number, header_hash).alias("file"),
        "header_line",
        "source_id",
        coalesce("record_text", lit("")).alias("line"),
    )
    partition_cols = ["export_kind", "file"]
    is_first = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy("source_id")) == 1
    )
    line = when(is_first, concat_ws("\n", "header_line", "line")).otherwise(col("line"))
    sorted_lines = lines.withColumn("line", line).sortWithinPartitions(
        *partition_cols, "source_id"
    )
    writer = sorted_lines.select(*partition_cols, "line").write.options(
        **_NO_CHECKSUM_OPTIONS
    )
    writer.partitionBy(*partition_cols).text(os.fspath(folder))

    source_files = records.select("file_name", "export_kind").distinct()
    manifest = source_files.select(file_id, "*").toDF(
        "file", "original_name", "original_kind"
    )
    writer = manifest.write.option("mapreduce.output.basename", "names")
    writer.json(f"{os.fspath(folder)}/{_MANIFEST}")


def _extract_from_path(pattern: str) -> Column:
    path = url_decode(replace("path", lit("+"), lit("%2B")))
    return when(path.rlike(pattern), regexp_extract(path, pattern, 1))


def _export_kind(folder: Location) -> Column:
    if not isinstance(folder, RoutedFolder):
        kind_regex = "|".join(LAYOUTS)
        folder_regex = f"[/=]({kind_regex})(/file=[^/]+)?/[^/]+$"
        name_regex = f"/({kind_regex})[-_. ][^/]*$"
        return coalesce(
            "original_kind",
            _extract_from_path(folder_regex),
            _extract_from_path(name_regex),
        )
    if unknown_kinds := set(folder.rules.values()) - set(LAYOUTS):
        raise ValueError(f"there are no exports of kind {sorted(unknown_kinds)}")
    kind_exprs = (
        when(
            is_full_match(
                col("file_name"), "(?s:.*)".join(map(re.escape, pattern.split("*")))
            ),
            kind,
        )
        for pattern, kind in folder.rules.items()
    )
    return coalesce(*kind_exprs, lit(None).cast("string"))
