"""Schemas and constraints for the plant's tables and change feeds.

Validation, loads, inserts and deletes are all driven by these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
DAY = DateType()
QUANTITY = DecimalType(6, 2)
STORED_COST = DecimalType(8, 2)

INSERT, UPDATE, DELETE = "I", "U", "D"

SHIFT_KEY = ("shift_date", "department")


class OnDelete(Enum):
    """The action applied to a child row when its parent is deleted."""

    RESTRICT = "restrict"
    CASCADE = "cascade"
    SET_NULL = "set null"


@dataclass(frozen=True)
class Field:
    """A stored column and its constraints.

    ``role`` is the column's canonical name, shared across all tables and write requests:
    ``employees.id`` and ``departments.manager`` both have the role ``employee``.
    """

    name: str
    type: DataType
    role: str
    required: bool = True
    max_length: int | None = None
    positive: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """A reference to a parent table, via the child columns whose roles match the parent's key."""

    parent: Table
    on_delete: OnDelete = OnDelete.RESTRICT


@dataclass(frozen=True)
class Table:
    """A table definition. ``key`` is the primary key as roles; ``noun`` is the entity name."""

    name: str
    noun: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    generated_id: bool = False

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def roles(self) -> list[str]:
        return [field.role for field in self.fields]

    @property
    def key_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.role in self.key]

    @property
    def day(self) -> str | None:
        """The table's date partition column, or None if it has no date column."""
        return next((field.name for field in self.fields if field.type == DAY), None)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


@dataclass(frozen=True)
class ChangeFeed:
    """A change data capture (CDC) feed for a table, with before and after images of each row.

    ``value`` is the table's only non-key column.
    """

    name: str
    table: Table
    value: str

    @property
    def schema(self) -> StructType:
        image_types = {
            f"{prefix}_{field.name}": field.type
            for prefix in ("old", "new")
            for field in self.table.fields
        }
        return _build_struct_type(
            seq=ID, changed_at=TimestampNTZType(), op=TEXT, **image_types
        )


def _build_struct_type(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


EMPLOYEES = Table(
    "employees",
    "employee",
    (
        Field("id", ID, "employee"),
        Field("name", TEXT, "name", max_length=32),
        Field("surname", TEXT, "surname", max_length=32),
        Field("phone", TEXT, "phone", required=False, max_length=16),
    ),
    key=("employee",),
    generated_id=True,
)

INGREDIENTS = Table(
    "ingredients",
    "ingredient",
    (
        Field("name", TEXT, "ingredient", max_length=256),
        Field("price_per_unit", QUANTITY, "number", positive=True),
    ),
    key=("ingredient",),
)

RECIPES = Table(
    "recipes",
    "recipe",
    (Field("name", TEXT, "recipe", max_length=32),),
    key=("recipe",),
)

DEPARTMENTS = Table(
    "departments",
    "department",
    (
        Field("id", ID, "department"),
        Field("name", TEXT, "name", required=False, max_length=32),
        Field("manager", ID, "employee", required=False),
    ),
    key=("department",),
    foreign_keys=(ForeignKey(EMPLOYEES, OnDelete.SET_NULL),),
    generated_id=True,
)

RECIPE_LINES = Table(
    "ingredients_in_recipes",
    "line",
    (
        Field("recipe", TEXT, "recipe", max_length=32),
        Field("ingredient", TEXT, "ingredient", max_length=32),
        Field("amount", QUANTITY, "number", required=False, positive=True),
    ),
    key=("recipe", "ingredient"),
    foreign_keys=(
        ForeignKey(RECIPES, OnDelete.CASCADE),
        ForeignKey(INGREDIENTS, OnDelete.CASCADE),
    ),
)

SHIFTS = Table(
    "shifts",
    "shift",
    (
        Field("date_of_shift", DAY, "shift_date"),
        Field("department", ID, "department"),
        Field("cost", STORED_COST, "cost", required=False),
    ),
    key=SHIFT_KEY,
    foreign_keys=(ForeignKey(DEPARTMENTS),),
)

PRODUCTION = Table(
    "production",
    "output",
    (
        Field("shift_date", DAY, "shift_date"),
        Field("department", ID, "department"),
        Field("recipe", TEXT, "recipe", max_length=32),
        Field("amount", QUANTITY, "number", positive=True),
    ),
    key=(*SHIFT_KEY, "recipe"),
    foreign_keys=(ForeignKey(RECIPES), ForeignKey(SHIFTS)),
)

ROSTER = Table(
    "workers_on_shifts",
    "booking",
    (
        Field("employee", ID, "employee"),
        Field("shift_date", DAY, "shift_date"),
        Field("department", ID, "department"),
    ),
    key=("employee", "shift_date"),
    foreign_keys=(ForeignKey(EMPLOYEES), ForeignKey(SHIFTS)),
)

# Topological order: every table's parents are in an earlier tier.
DEPENDENCY_TIERS = (
    (EMPLOYEES, INGREDIENTS, RECIPES),
    (DEPARTMENTS, RECIPE_LINES),
    (SHIFTS,),
    (PRODUCTION, ROSTER),
)
TABLES = tuple(table for tier in DEPENDENCY_TIERS for table in tier)
ROLE_TYPES = {field.role: field.type for table in TABLES for field in table.fields}

PRODUCTION_CHANGES = ChangeFeed("production_changes", PRODUCTION, value="amount")
ROSTER_CHANGES = ChangeFeed("roster_changes", ROSTER, value="department")

SCHEMAS = {
    **{table.name: table.schema for table in TABLES},
    PRODUCTION_CHANGES.name: PRODUCTION_CHANGES.schema,
    ROSTER_CHANGES.name: ROSTER_CHANGES.schema,
    "price_changes": _build_struct_type(
        seq=ID, changed_at=TimestampNTZType(), name=TEXT, price_per_unit=QUANTITY
    ),
    "write_requests": _build_struct_type(
        request_id=ID,
        batch_id=ID,
        target_table=TEXT,
        op=TEXT,
        employee=ID,
        department=ID,
        name=TEXT,
        surname=TEXT,
        phone=TEXT,
        recipe=TEXT,
        ingredient=TEXT,
        date_text=TEXT,
        number_text=TEXT,
    ),
    "correction_requests": _build_struct_type(
        request_id=ID,
        batch_id=ID,
        target_table=TEXT,
        op=TEXT,
        employee=ID,
        department=ID,
        recipe=TEXT,
        ingredient=TEXT,
        date_text=TEXT,
        number_text=TEXT,
    ),
}


def get_child_tables(parent: Table, on_delete: OnDelete) -> list[Table]:
    """Return the tables that have a foreign key to ``parent`` with the given ON DELETE action."""
    return [
        table for table in TABLES if ForeignKey(parent, on_delete) in table.foreign_keys
    ]
