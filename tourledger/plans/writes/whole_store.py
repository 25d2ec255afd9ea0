"""Multi-table writes that enforce referential integrity."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    col,
    exists,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from tourledger.clock import NOW
from tourledger.model.fields import FieldType, Table
from tourledger.model.tables import (
    CLIENTS,
    REQUEST_TABLES,
    TRAVELERS,
    USERS,
    WRITE_REQUESTS,
)
from tourledger.operators.changes import with_new_keys
from tourledger.operators.constraints import (
    WHOLE_ROW,
    add_reasons,
    build_reasons,
    list_stored_tables,
    unpivot_unique_fields,
)
from tourledger.operators.frames import run_concurrently, union_all
from tourledger.operators.lookups import semi_join, lookup_join, anti_join
from tourledger.operators.requests import (
    CHANGE_KINDS,
    DELETE,
    REQUEST_ORDER,
    get_rejected_requests,
    filter_requests,
    get_valid_requests,
)
from tourledger.plans.quality.integrity import find_rows_to_purge
from tourledger.plans.writes.batch import (
    PROCESSED_REQUESTS,
    QUARANTINE,
    WriteBatch,
    apply_once,
)
from tourledger.plans.writes.merges import build_merged_rows, with_target_state_reasons
from tourledger.sources.files import materialize
from tourledger.sources.store import Location, Store, StoreSource, Tables, open_store

# Tables referenced by foreign keys, ordered children first.
_PARENT_TABLES = (TRAVELERS, CLIENTS, USERS)
_PARENT_KEY = ["parent_table", "parent_id"]


def apply_write_requests(
    spark: SparkSession,
    source: StoreSource,
    *,
    output: Location | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Validate and apply all pending writes across the store, and return each request's outcome.

    ``outcome`` is the first match among: unsupported (unknown table or change kind), unsound (fails
    validation), orphaned, duplicate (email or invoice number used by another row), restricted
    (delete of a referenced row), ignored (target row in the wrong state at the time of the request)
    and applied. For applied requests, ``row_id`` identifies the target row and ``row_kept``
    indicates whether it exists after the run. All other requests go to ``quarantined_requests``.
    Subsequent runs process only new requests. Unparseable ID lists are stored as null; use
    ``check_json_values`` to detect them beforehand.
    """
    store = open_store(spark, source, output)
    target_tables = [table.name for table in REQUEST_TABLES]
    apply = partial(_apply_requests, store, now)
    return apply_once(store, "store", store[WRITE_REQUESTS.name], target_tables, apply)


def purge_unblocked_rows(
    spark: SparkSession, source: StoreSource, *, output: Location | None = None
) -> DataFrame:
    """Delete former clients, their travelers and inactive users, unless still referenced.

    Travelers are deleted first, then clients, then users; deleted rows do not block later deletes.
    Tables are written in the same order, so an interrupted run never leaves dangling references.
    Returns each candidate's outcome (deleted or blocked) and the number of rows blocking it.
    """
    store = open_store(spark, source, output)
    other_tables = [
        table for table in list_stored_tables(store) if table not in _PARENT_TABLES
    ]
    inputs = [find_rows_to_purge(store), _count_references(store, other_tables)]
    candidates, *ref_counts = run_concurrently(
        spark, [partial(materialize, df) for df in inputs]
    )
    results = []
    for table in _PARENT_TABLES:
        ref_totals = (
            union_all(ref_counts)
            .groupBy(*_PARENT_KEY)
            .agg(F.sum("count").alias("count"))
        )
        joined = lookup_join(
            candidates.filter(col("parent_table") == table.name),
            ref_totals,
            _PARENT_KEY,
        )
        results.append(materialize(joined))
        delete_keys = (
            results[-1].filter("count IS NULL").selectExpr(f"parent_id AS {table.key}")
        )
        store.replace(
            table.name, store[table.name].join(delete_keys, table.key, "left_anti")
        )
        if table.foreign_keys:
            ref_counts.append(_count_references(store, [table]))
    return union_all(results).selectExpr(
        "parent_table AS table_name",
        "parent_id AS record_id",
        "if(count IS NULL, 'deleted', 'blocked') AS outcome",
        "nvl(count, 0) AS blocking_rows",
    )


def _count_references(tables: Tables, child_tables: list[Table]) -> DataFrame:
    """Return the ``count`` of child rows referencing each parent row through any foreign key."""

    def explode_references(child: Table) -> DataFrame:
        fk_exprs = (
            f"('{f.parent}' AS parent_table, {f.name} AS parent_id)"
            for f in child.foreign_keys
        )
        structs = ", ".join(f"struct{fk_expr}" for fk_expr in fk_exprs)
        return tables[child.name].selectExpr(
            f"inline(array_distinct(array({structs})))"
        )

    references = union_all(
        explode_references(child) for child in child_tables if child.foreign_keys
    )
    return references.filter("parent_id IS NOT NULL").groupBy(*_PARENT_KEY).count()


def _apply_requests(
    store: Store, now: datetime, requests: DataFrame, label: str
) -> DataFrame:
    requests = store.append(PROCESSED_REQUESTS, requests.distinct(), label)
    batches = [
        WriteBatch(
            store, table, filter_requests(requests, [table], *CHANGE_KINDS), label
        )
        for table in REQUEST_TABLES
    ]
    screened = run_concurrently(
        store.spark, [partial(_validate_batch, batch) for batch in batches]
    )
    by_table = {
        table.name: df for table, df in zip(REQUEST_TABLES, screened, strict=True)
    }
    restricted = materialize(_find_restricted_deletes(store.without(label), by_table))
    merge_tasks = [
        partial(_merge_table, batch, by_table[batch.table.name], restricted, now)
        for batch in batches
    ]
    rejected, applied = zip(*run_concurrently(store.spark, merge_tasks), strict=True)

    supported = filter_requests(requests, REQUEST_TABLES, *CHANGE_KINDS)
    unsupported = anti_join(
        requests, supported, ["table_name", "change_kind"]
    ).withColumn("reasons", build_reasons({WHOLE_ROW: lit("unsupported")}))
    quarantined = store.append(QUARANTINE, union_all([*rejected, unsupported]), label)
    return union_all([_with_outcome(quarantined), *applied]).select(
        "request_id", "table_name", "change_kind", "outcome", "row_id", "row_kept"
    )


def _validate_batch(batch: WriteBatch) -> DataFrame:
    """Validate a batch, allowing unparseable ID lists since no column constraint covers them."""
    id_list_cols = [
        field.name for field in batch.table.fields if field.kind is FieldType.ID_LIST
    ]
    rejection_reasons = F.filter(
        "reasons", lambda reason: ~reason["column_name"].isin(id_list_cols)
    )
    return batch.screen().withColumn("reasons", rejection_reasons)


def _with_outcome(rejected: DataFrame) -> DataFrame:
    rules = col("reasons.rule")
    unique_cols = [
        field.name for table in REQUEST_TABLES for field in table.unique_fields
    ]
    non_column_rules = (
        "unsupported",
        "orphaned",
        "duplicate",
        "restricted",
        "no_such_row",
    )
    outcome = (
        when(array_contains(rules, "unsupported"), "unsupported")
        .when(exists(rules, lambda rule: ~rule.isin(*non_column_rules)), "unsound")
        .when(array_contains(rules, "orphaned"), "orphaned")
        .when(arrays_overlap("reasons.column_name", lit(unique_cols)), "duplicate")
        .when(array_contains(rules, "restricted"), "restricted")
    )
    return rejected.withColumn("outcome", outcome.otherwise("ignored"))


def _valid_writes(screened: DataFrame) -> DataFrame:
    return get_valid_requests(screened).filter(col("change_kind") != DELETE)


def _find_restricted_deletes(
    prior_store: Store, screened: dict[str, DataFrame]
) -> DataFrame:
    """Return a violation for each delete of a row referenced by a stored row or a valid write."""
    deletes = union_all(
        get_valid_requests(screened[table.name])
        .filter(col("change_kind") == DELETE)
        .selectExpr(
            "request_id",
            f"'{table.key}' AS column_name",
            f"'{table.name}' AS parent_table",
            "record_id AS parent_id",
        )
        for table in _PARENT_TABLES
    )
    if not deletes.isEmpty():
        writes = {name: _valid_writes(df) for name, df in screened.items()}
        stored_refs = _count_references(prior_store, list_stored_tables(prior_store))
        deletes = semi_join(
            deletes,
            stored_refs.union(_count_references(writes, REQUEST_TABLES)),
            _PARENT_KEY,
        )
    return deletes.selectExpr("request_id", "column_name", "'restricted' AS rule")


def _find_unique_violations(batch: WriteBatch, screened: DataFrame) -> DataFrame:
    """Return a violation for each write that sets a unique column to a value another row owns.

    A value is owned by the stored rows that contain it or, if there are none, by the target row of
    the first valid request that sets it.
    """
    table = batch.table
    join_keys = ["column_name", "value"]
    # Treat each request without a key as targeting a distinct row.
    target = expr(
        "struct(record_id, if(record_id IS NULL, request_id, NULL) AS keyless) AS target"
    )
    incoming = unpivot_unique_fields(
        _valid_writes(screened), table.unique_fields, *REQUEST_ORDER, target
    )
    stored_target = expr(
        f"struct({table.key} AS record_id, bigint(NULL) AS keyless) AS target"
    )
    existing = semi_join(
        unpivot_unique_fields(batch.stored_rows(), table.unique_fields, stored_target),
        incoming,
        join_keys,
    )
    existing = materialize(existing)
    first_target = min_by("target", struct(*REQUEST_ORDER)).alias("target")
    owners = union_all(
        [
            existing,
            anti_join(incoming, existing, join_keys)
            .groupBy(*join_keys)
            .agg(first_target),
        ]
    )
    conflicts = anti_join(incoming, owners, [*join_keys, "target"])
    return conflicts.selectExpr("request_id", "column_name", "'duplicate' AS rule")


def _merge_table(
    batch: WriteBatch, screened: DataFrame, findings: DataFrame, now: datetime
) -> tuple[DataFrame, DataFrame]:
    """Merge a batch into its table; return rejected requests and the outcomes of applied ones."""
    table = batch.table
    if table.unique_fields:
        findings = findings.union(materialize(_find_unique_violations(batch, screened)))
    checked = with_target_state_reasons(
        batch, add_reasons(screened, findings, "request_id")
    )
    applied = with_new_keys(get_valid_requests(checked), batch.last_key())
    written = batch.store.replace(
        table.name, build_merged_rows(batch, applied, now), batch.label
    )
    written_keys = written.selectExpr(f"{table.key} AS record_id", "true AS is_kept")
    outcomes = lookup_join(applied, written_keys, ["record_id"]).selectExpr(
        "request_id",
        "request.table_name",
        "change_kind",
        "'applied' AS outcome",
        "record_id AS row_id",
        "is_kept IS NOT NULL AS row_kept",
    )
    return materialize(get_rejected_requests(checked)), materialize(outcomes)
