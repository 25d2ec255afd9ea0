"""Field and table definitions for declaring schemas and their constraints."""

from dataclasses import dataclass, replace
from enum import StrEnum
from functools import cached_property


class FieldType(StrEnum):
    """A column's logical type, which determines its Spark type and how strings are parsed."""

    TEXT = "text"
    BIGINT = "bigint"
    INT = "int"
    MONEY = "money"
    PERCENT = "percent"
    DATE = "date"
    TIME = "time"
    TIMESTAMP = "timestamp"
    BOOLEAN = "boolean"
    ID_LIST = "id_list"
    TEXT_LIST = "text_list"


SQL_TYPES = {
    FieldType.TEXT: "string",
    FieldType.BIGINT: "bigint",
    FieldType.INT: "int",
    FieldType.MONEY: "decimal(10,2)",
    FieldType.PERCENT: "decimal(5,2)",
    FieldType.DATE: "date",
    FieldType.TIME: "string",
    FieldType.TIMESTAMP: "timestamp",
    FieldType.BOOLEAN: "boolean",
    FieldType.ID_LIST: "array<bigint>",
    FieldType.TEXT_LIST: "array<string>",
}
DECIMAL_TYPES = (FieldType.MONEY, FieldType.PERCENT)
NUMERIC_TYPES = (FieldType.BIGINT, FieldType.INT, *DECIMAL_TYPES)

# Sentinel for columns that default to the write timestamp.
WRITE_TIME = "now"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``values`` lists the allowed values, ``default`` is the string used when the column is omitted,
    and ``parent`` is the table a foreign key references. ``unique`` ignores case and accents. A
    ``secret`` column is encrypted at rest, and a ``tracks_updates`` column is refreshed whenever
    its row changes. An ``extra`` column may be absent from a store's files, and is then null.
    """

    name: str
    kind: FieldType = FieldType.TEXT
    max_length: int | None = None
    values: tuple[str, ...] = ()
    required: bool = False
    default: str | None = None
    parent: str | None = None
    unique: bool = False
    secret: bool = False
    tracks_updates: bool = False
    extra: bool = False

    @property
    def sql_type(self) -> str:
        return SQL_TYPES[self.kind]


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition whose first field is its key.

    The four smaller booking types share one physical table. Each has its own ``Table``, with its
    own constraints and key sequence, covering the stored rows that match its ``booking_type``.
    """

    name: str
    fields: tuple[Field, ...]
    booking_type: str | None = None

    def __getitem__(self, column: str) -> Field:
        return self._by_name[column]

    def __repr__(self) -> str:
        return f"Table({self.booking_type or self.name})"

    @cached_property
    def _by_name(self) -> dict[str, Field]:
        return {field.name: field for field in self.fields}

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def identity(self) -> list[str]:
        """The columns that uniquely identify a stored row."""
        return (
            [self.key, "booking_type"]
            if "booking_type" in self._by_name
            else [self.key]
        )

    @property
    def columns(self) -> list[str]:
        return list(self._by_name)

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.sql_type}" for field in self.fields)

    @property
    def writable(self) -> list[Field]:
        """The fields that a write request may set: all but the key and the timestamps."""
        return [
            field for field in self.fields[1:] if field.kind is not FieldType.TIMESTAMP
        ]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def extras(self) -> list[Field]:
        return [field for field in self.fields if field.extra]

    @property
    def unique_fields(self) -> list[Field]:
        return [field for field in self.fields if field.unique]

    def requiring(self, *columns: str) -> "Table":
        """Return a copy of this table with the given columns also marked as required."""
        fields = (
            replace(f, required=True) if f.name in columns else f for f in self.fields
        )
        return replace(self, fields=tuple(fields))


def text(name: str, max_length: int | None = None, **options) -> Field:
    """Define a string field of at most ``max_length`` code points."""
    return Field(name, max_length=max_length, **options)


def choice(name: str, *values: str, **options) -> Field:
    """Define a string field restricted to ``values``."""
    return Field(name, values=values, **options)


def foreign_key(name: str, parent: str, **options) -> Field:
    """Define a foreign key referencing the ``parent`` table."""
    return Field(name, FieldType.BIGINT, parent=parent, **options)


def bigint(name: str, **options) -> Field:
    """Define a 64-bit integer field."""
    return Field(name, FieldType.BIGINT, **options)


def key(name: str) -> Field:
    """Define a surrogate key."""
    return bigint(name, required=True)


def money(name: str, **options) -> Field:
    """Define a monetary field with two decimal places."""
    return Field(name, FieldType.MONEY, **options)


def date_field(name: str, **options) -> Field:
    """Define a date field."""
    return Field(name, FieldType.DATE, **options)
