"""Test helpers for building small stores from rows and comparing results."""

import csv
import io
import json
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tourledger.model.fields import FieldType
from tourledger.model.tables import EXPORT_RECORDS, STORE_TABLES, TABLES, WRITE_REQUESTS

INPUT_TABLES = [table.name for table in (*STORE_TABLES, WRITE_REQUESTS, EXPORT_RECORDS)]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "boolean": pa.bool_(),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}


def day(offset=0):
    """Return the business date plus ``offset`` days."""
    return date(2025, 6, 1) + timedelta(offset)


def moment(minutes=0):
    """Return the UTC timestamp ``minutes`` after the start of the day before the business date."""
    return datetime(2025, 5, 31, tzinfo=UTC) + timedelta(minutes=minutes)


_DEFAULT_VALUES = {
    FieldType.TEXT: "x",
    FieldType.BIGINT: 1,
    FieldType.DATE: day(),
    FieldType.MONEY: Decimal(1),
    FieldType.TIMESTAMP: moment(),
}


def write_table(path, table_name, rows):
    """Write dict rows to Parquet, defaulting to sequential keys and placeholder required values."""
    table = TABLES[table_name]
    defaults = {
        field.name: _DEFAULT_VALUES[field.kind]
        for field in table.fields
        if field.required
    }
    filled_rows = [
        {**defaults, table.key: row_id, **row} for row_id, row in enumerate(rows, 1)
    ]
    assert all(set(row) <= set(table.columns) for row in filled_rows)
    fields = [
        f
        for f in table.fields
        if not f.extra or any(f.name in row for row in filled_rows)
    ]
    schema = pa.schema((field.name, _ARROW_TYPES[field.sql_type]) for field in fields)
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(filled_rows, schema), path)


def write_store(folder, **tables):
    """Write a store with the given rows, leaving other tables empty, and return its path."""
    for name in {*INPUT_TABLES, *tables}:
        write_table(Path(folder) / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_export(kind, header_line, *lines, **columns):
    """Build the ``export_records`` rows for one export file."""
    file_metadata = {
        "file_name": f"{kind}.csv",
        "export_kind": kind,
        "header_line": header_line,
        **columns,
    }
    return [{**file_metadata, "record_text": line} for line in lines]


def csv_line(fields, quoting=csv.QUOTE_MINIMAL):
    """Serialize fields as a single CSV record."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def make_request(table_name, change_kind, record_id=None, at=0, **values):
    """Build a write request row; ``at`` is the minute offset passed to ``moment``."""
    return {
        "table_name": table_name,
        "change_kind": change_kind,
        "record_id": record_id,
        "requested_at": moment(at),
        "payload": json.dumps(values),
    }


def make_audit_entry(
    table_name, change_kind, record_id=1, at=0, old=None, new=None, **columns
):
    """Build an audit log row; ``at`` is a minute offset, or None for a null timestamp."""
    return {
        "table_name": table_name,
        "change_kind": change_kind,
        "record_id": record_id,
        "changed_at": None if at is None else moment(at),
        "old_values": old and json.dumps(old),
        "new_values": new and json.dumps(new),
        **columns,
    }


def make_traveler(first_name, last_name, client_id=1, **columns):
    """Build a traveler row."""
    return {
        "first_name": first_name,
        "last_name": last_name,
        "client_id": client_id,
        **columns,
    }


def records(df):
    """Collect a DataFrame as dicts, preserving row order, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def rows(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    collected = [tuple(row.values()) for row in records(df.select(*columns or "*"))]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def values(df, column):
    """Collect one column as a sorted list."""
    return [value for (value,) in rows(df, column)]


def get_physical_plan(df):
    """Return the physical plan as text; after an action on ``df``, this is the plan that ran."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(folder, sql):
    """Run DuckDB SQL over the Parquet tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, folder, sql):
    """Assert that ``df`` has the same columns and rows as the SQL result; return the row count."""

    def to_multiset(table):
        return Counter(
            tuple(
                tuple(value) if isinstance(value, list) else value
                for value in row.values()
            )
            for row in table.to_pylist()
        )

    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert actual.column_names == expected.column_names
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"extra {list(actual_rows - expected_rows)[:3]}, missing {list(expected_rows - actual_rows)[:3]}"
    return actual.num_rows


def edit_distance(first, second):
    """Return the Levenshtein distance between two strings."""
    costs = list(range(len(second) + 1))
    for row, a in enumerate(first, 1):
        prev_costs, costs = costs, [row]
        for column, b in enumerate(second, 1):
            costs.append(
                min(
                    prev_costs[column] + 1,
                    costs[-1] + 1,
                    prev_costs[column - 1] + (a != b),
                )
            )
    return costs[-1]
