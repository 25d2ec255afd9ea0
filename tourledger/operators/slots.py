"""Unpivot numbered column groups, such as ``ff1_number`` to ``ff9_number``, into rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tourledger.functions.text import sql_string

# A slot is a pair of mappings: label name to constant, and value name to source column.
Slot = tuple[Mapping[str, str | int], Mapping[str, str]]


def numbered_slots(
    pattern: str, slot_numbers: Iterable[int], field_names: Iterable[str]
) -> list[Slot]:
    """Build slots labelled ``slot`` from a column name pattern like ``segment{slot}_{name}``."""
    field_names = list(field_names)
    return [
        (
            {"slot": slot},
            {name: pattern.format(slot=slot, name=name) for name in field_names},
        )
        for slot in slot_numbers
    ]


def non_empty_slots(slots: Iterable[Slot]) -> Column:
    """Build an array with a struct per slot that has a non-null value, to explode with ``inline``."""

    def build_slot_sql(
        labels: Mapping[str, str | int], value_cols: Mapping[str, str]
    ) -> str:
        literals = {
            k: sql_string(v) if isinstance(v, str) else v for k, v in labels.items()
        }
        fields = ", ".join(
            f"{expr} AS {name}" for name, expr in (literals | value_cols).items()
        )
        has_value = " OR ".join(
            f"{column} IS NOT NULL" for column in value_cols.values()
        )
        return f"if({has_value}, array(struct({fields})), array())"

    return F.expr(f"concat({', '.join(build_slot_sql(*slot) for slot in slots)})")
