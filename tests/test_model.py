"""Tests for table definitions and export layouts."""

import pytest

from tests.support import INPUT_TABLES
from tourledger.model.exports import LAYOUTS, get_layouts
from tourledger.model.tables import (
    CORPORATE_ACCOUNTS,
    OTHER_SERVICES,
    RENTALS,
    ROOM_BLOCKS,
    SERVICE_FEES,
    SERVICE_TABLES,
    STORE_TABLES,
    TABLES,
)
from tourledger.operators.staging import get_loaded_fields


@pytest.mark.parametrize("name", INPUT_TABLES)
def test_declared_schema_matches_parquet_schema(spark, sample, name):
    declared_dtypes = [
        (field.name, field.sql_type) for field in TABLES[name].fields if not field.extra
    ]
    assert spark.read.parquet(f"{sample}/{name}.parquet").dtypes == declared_dtypes


def test_tables_are_in_foreign_key_dependency_order():
    seen = set()
    for table in STORE_TABLES:
        assert {field.parent for field in table.foreign_keys} <= seen
        seen.add(table.name)


def test_defaults_are_allowed_values():
    for table in (*TABLES.values(), *SERVICE_TABLES):
        assert all(
            f.default in f.values for f in table.fields if f.values and f.default
        )


def test_column_groups_are_complete():
    sizes = {group: len(columns) for group, columns in CORPORATE_ACCOUNTS.items()}
    assert sizes == {"airline": 27, "car": 8, "ground": 8}
    assert len(SERVICE_FEES) == 14


def test_service_booking_constraints_differ_by_type():
    assert RENTALS["traveler_id"].required and not ROOM_BLOCKS["traveler_id"].required
    assert (
        ROOM_BLOCKS["start_date"].required and not OTHER_SERVICES["start_date"].required
    )
    assert (
        ROOM_BLOCKS["status"].default == "Contracted"
        and "status" not in RENTALS.columns
    )


@pytest.mark.parametrize("kind", LAYOUTS)
def test_load_populates_all_required_columns_without_defaults(kind):
    layout = LAYOUTS[kind]
    required_fields = {
        field
        for field in layout.table.fields[1:]
        if field.required and not field.default
    }
    assert required_fields <= set(get_loaded_fields(layout))


def test_get_layouts_sorts_by_load_order_and_rejects_unknown_kinds():
    assert [layout.kind for layout in get_layouts(["air", "clients"])] == [
        "clients",
        "air",
    ]
    with pytest.raises(ValueError, match="trains"):
        get_layouts(["trains"])
