"""Post-migration backfill of the foreign keys (links) that the loads leave null or incorrect."""

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from tourledger.clock import NOW
from tourledger.model.exports import LAYOUTS, ExportLayout, get_layouts
from tourledger.model.fields import Table
from tourledger.model.tables import (
    CLIENTS,
    CHAUFFEUR_BOOKINGS,
    TABLES,
    TRAVELERS,
    USERS,
)
from tourledger.operators.cells import map_columns
from tourledger.operators.conform import refresh_updated_at
from tourledger.operators.frames import run_concurrently, union_all
from tourledger.operators.lookups import (
    lookup_join,
    match_traveler_name,
    build_name_index,
    resolve_user,
    get_traveler_names,
)
from tourledger.operators.staging import LINEAGE_COLUMNS, deliveries, with_lineage
from tourledger.plans.migration.loader import read_loaded_rows
from tourledger.plans.migration.migrate import migrate_or_raise
from tourledger.sources.export_folder import export_records
from tourledger.sources.files import materialize_by
from tourledger.sources.store import (
    Location,
    Store,
    StoreSource,
    open_store,
    read_table,
)

LINKS_TO_REVIEW = "links_to_review"
_LINKED_LAYOUTS = [
    layout for layout in LAYOUTS.values() if layout.table not in (USERS, CLIENTS)
]
# The export kinds that populate each table; several kinds share the service bookings table.
_KINDS_BY_TABLE = {
    TABLES[name]: [
        layout.kind for layout in _LINKED_LAYOUTS if layout.table.name == name
    ]
    for name in dict.fromkeys(layout.table.name for layout in _LINKED_LAYOUTS)
}
_ROW_KEY = ["export_kind", "record_id"]


def write_back_resolved_links(
    spark: SparkSession,
    source: StoreSource,
    *,
    exports: Location | None = None,
    output: Location | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Migrate all exports, then backfill the agent and traveler links in the migrated rows.

    A row's agent (``documented_by`` for travelers) is the user matching its record's Agent Email.
    An ``other`` booking is linked to the traveler that uniquely matches its free-text name
    (``filled``). A booking linked to another client's traveler is relinked to its own client's
    traveler with the same name (``corrected``). Unknown emails and unresolved names are written to
    ``links_to_review``. Links modified since the load are preserved, so the job is idempotent. The
    result is read back from the target tables and identifies migrated travelers by source record.
    """
    store = open_store(spark, source, output)
    records = export_records(spark, store, exports, list(LAYOUTS))
    records = materialize_by(records, "export_kind", LAYOUTS)
    migrate_or_raise(store, deliveries(records, get_layouts(None)), now)

    links = materialize_by(_resolve_links(store, records), "export_kind", LAYOUTS)
    first_keys = dict(links.groupBy("export_kind").agg(F.min("record_id")).collect())
    upserts = [
        partial(_upsert_links, store, table, links, first_keys, now)
        for table in _KINDS_BY_TABLE
    ]
    run_concurrently(
        spark,
        [*upserts, lambda: store.replace(LINKS_TO_REVIEW, _get_links_to_review(links))],
    )
    return _read_written_links(store, links, first_keys)


def _link_columns(table: Table) -> dict[str, str]:
    """Map ``agent_id`` and, where applicable, ``traveler_id`` to the table's column names."""
    if table is TRAVELERS:
        return {"agent_id": "documented_by"}
    traveler_column = (
        "primary_traveler_id" if table is CHAUFFEUR_BOOKINGS else "traveler_id"
    )
    return {"agent_id": "agent_id", "traveler_id": traveler_column}


def _select_links(
    df: DataFrame, table: Table, extra_columns: Sequence[str] = ()
) -> DataFrame:
    link_exprs = (
        f"{column} AS {name}" for name, column in _link_columns(table).items()
    )
    return df.selectExpr(
        "export_kind", f"{table.key} AS record_id", *link_exprs, *extra_columns
    )


def _read_rows_from_keys(
    store: Store, table: Table, first_keys: Mapping[str, int]
) -> DataFrame:
    """Read a table's current rows at or above each kind's first key, adding ``export_kind``.

    A load assigns keys above all existing ones, so this filter prunes the files of earlier rows.
    """
    kind_cases, key_filter = [], lit(False)
    for kind in _KINDS_BY_TABLE[table]:
        booking_type = LAYOUTS[kind].table.booking_type
        matches_kind = (
            col("booking_type") == booking_type if booking_type else lit(True)
        )
        kind_cases.append(when(matches_kind, kind))
        if kind in first_keys:
            key_filter |= matches_kind & (col(table.key) >= first_keys[kind])
    return (
        read_table(store, table)
        .filter(key_filter)
        .withColumn("export_kind", coalesce(*kind_cases))
    )


def _resolve_links(store: Store, records: DataFrame) -> DataFrame:
    """Return each migrated row's links as loaded, plus ``new_agent_id`` and ``new_traveler_id``."""

    def read_loaded_links(layout: ExportLayout) -> DataFrame:
        rows = read_loaded_rows(store, layout).withColumn(
            "export_kind", lit(layout.kind)
        )
        return _select_links(
            rows, layout.table, ["client_id", "source_id", *LINEAGE_COLUMNS]
        )

    loaded = union_all(map(read_loaded_links, _LINKED_LAYOUTS))
    headers = {"agent_email": "Agent Email", "name_text": "NAME"}
    cells = map_columns(with_lineage(records), headers, *LINEAGE_COLUMNS).distinct()
    is_other = col("export_kind") == "other"
    rows = lookup_join(loaded, cells, LINEAGE_COLUMNS, "inner").withColumnRenamed(
        "traveler_id", "loaded_id"
    )
    rows = rows.withColumn("name_text", when(is_other, col("name_text")))
    rows = match_traveler_name(
        resolve_user(rows, store, "agent_email"), store, "name_text"
    )

    travelers = get_traveler_names(store, "client_id")
    travelers_by_id = travelers.selectExpr(
        "traveler_id AS loaded_id", "traveler_name", "client_id AS owner"
    )
    join_keys = ["client_id", "traveler_name"]
    name_index = build_name_index(travelers, join_keys, "traveler_id").selectExpr(
        *join_keys, "traveler_id AS own_id"
    )
    corrected_id_expr = (
        "if(export_kind != 'credits' AND owner != client_id, own_id, NULL)"
    )
    return lookup_join(
        lookup_join(rows, travelers_by_id, ["loaded_id"]), name_index, join_keys
    ).selectExpr(
        *_ROW_KEY,
        "source_id",
        *headers,
        "agent_id",
        "loaded_id AS traveler_id",
        "user_id AS new_agent_id",
        f"coalesce(traveler_id, {corrected_id_expr}, loaded_id) AS new_traveler_id",
    )


def _upsert_links(
    store: Store,
    table: Table,
    links: DataFrame,
    first_keys: Mapping[str, int],
    now: datetime,
) -> None:
    columns = _link_columns(table)

    def needs_update(name: str) -> Column:
        return expr(
            f"{columns[name]} <=> link.{name} AND NOT link.{name} <=> link.new_{name}"
        )

    table_links = links.filter(col("export_kind").isin(_KINDS_BY_TABLE[table])).select(
        col("record_id").alias(table.key), "export_kind", struct("*").alias("link")
    )
    rows = _read_rows_from_keys(store, table, first_keys).join(
        table_links, [table.key, "export_kind"]
    )
    new_values = {
        column: when(needs_update(name), col(f"link.new_{name}")).otherwise(col(column))
        for name, column in columns.items()
    }
    changed = rows.filter(reduce(or_, map(needs_update, columns))).drop("export_kind")
    updated = changed.withColumns(
        {**new_values, **refresh_updated_at(table, lit(True), now)}
    ).drop("link")
    store.upsert(table.name, updated, f"links-{uuid.uuid4().hex}")


def _get_links_to_review(links: DataFrame) -> DataFrame:
    problems_expr = """stack(2,
        'unknown_agent_email', if(new_agent_id IS NULL, agent_email, NULL),
        'doubtful_traveler_name', if(new_traveler_id IS NULL, name_text, NULL)
    ) AS (problem, cell_text)"""
    return links.selectExpr(*_ROW_KEY, "source_id", problems_expr).filter(
        "cell_text IS NOT NULL"
    )


def _read_written_links(
    store: Store, links: DataFrame, first_keys: Mapping[str, int]
) -> DataFrame:
    written = union_all(
        _select_links(_read_rows_from_keys(store, table, first_keys), table)
        for table in _KINDS_BY_TABLE
    )
    migrated = links.selectExpr(*_ROW_KEY, "source_id", "traveler_id AS loaded_id")
    emails = store[USERS.name].selectExpr("user_id AS agent_id", "email AS agent_email")
    migrated_travelers = links.filter("export_kind = 'travelers'").selectExpr(
        "record_id AS traveler_id", "source_id AS traveler_source_id"
    )
    change_expr = "if(traveler_id <=> loaded_id, 'none', if(loaded_id IS NULL, 'filled', 'corrected'))"
    return (
        migrated.join(written, _ROW_KEY)
        .join(emails, "agent_id", "left")
        .join(migrated_travelers, "traveler_id", "left")
        .selectExpr(
            "source_id",
            "export_kind",
            "agent_email",
            f"{change_expr} AS traveler_change",
            "if(traveler_source_id IS NULL, traveler_id, NULL) AS stored_traveler_id",
            "traveler_source_id",
        )
    )
