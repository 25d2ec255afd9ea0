"""Load the ``.sql`` reference queries stored alongside the jobs.

Each file defines the result of the job of the same name in plain DuckDB SQL, not tuned for scale.
The queries document the jobs, and the tests compare their results. A file may start with
``-- uses: a, b`` to reference other queries as tables, or any of three metadata tables generated
from the data model: ``column_rules``, ``export_columns`` and ``account_columns``.
"""

import re
from collections.abc import Iterable, Mapping
from functools import cache
from pathlib import Path

from tourledger.model.exports import LAYOUTS
from tourledger.model.tables import (
    CORPORATE_ACCOUNTS,
    REQUEST_TABLES,
    SERVICE_TABLES,
    STORE_TABLES,
)


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the package's SQL files, keyed by file stem."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_sql(name: str) -> str:
    """Load the named SQL file as a single self-contained statement."""
    return expand_sql(sql_files()[name].read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for name in re.findall(r"\w+", directive):
                cte_sql = _build_metadata_ctes().get(name) or sql_files()[
                    name
                ].read_text(encoding="utf-8")
                collect_dependencies(cte_sql)
                ctes.setdefault(name, cte_sql)

    collect_dependencies(statement)
    if not ctes:
        return statement
    cte_definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{statement})"


@cache
def _build_metadata_ctes() -> dict[str, str]:
    column_rules = (
        {
            "target": table.booking_type or table.name,
            "column_name": field.name,
            "kind": field.kind.value,
            "required": field.required,
            "default_value": field.default,
            "max_length": field.max_length,
            "listed": field.values,
            "parent_table": field.parent,
            "is_key": field.name == table.key,
            "takes_requests": table in REQUEST_TABLES and field in table.writable,
        }
        for table in (*STORE_TABLES, *SERVICE_TABLES)
        for field in table.fields
    )
    export_columns = (
        {
            "export_kind": layout.kind,
            "header_name": column.header,
            "target": layout.table.booking_type or layout.table.name,
            "column_name": column.target,
            "cleaning": column.cleaning and column.cleaning.name,
        }
        for layout in LAYOUTS.values()
        for column in layout.columns
    )
    account_columns = (
        {"account_group": group, "account_name": name}
        for group, names in CORPORATE_ACCOUNTS.items()
        for name in names
    )
    return {
        "column_rules": _to_values_query(column_rules),
        "export_columns": _to_values_query(export_columns),
        "account_columns": _to_values_query(account_columns),
    }


def _to_values_query(rows: Iterable[Mapping[str, object]]) -> str:
    rows = list(rows)
    values_sql = ",\n".join(
        f"({', '.join(map(_to_sql_literal, row.values()))})" for row in rows
    )
    return f"SELECT * FROM (VALUES {values_sql}) AS declared ({', '.join(rows[0])})\n"


def _to_sql_literal(value: object) -> str:
    if isinstance(value, tuple):
        return f"[{', '.join(map(_to_sql_literal, value))}]"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return "NULL" if value is None else str(value)
