"""Reference implementation of the corrections job that applies one request at a time."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from plantledger import specs
from plantledger.schema import TABLES
from tests.serial_database import RuleViolationError, cents, fits, require
from tests.support import create_duckdb_connection

LINES = "ingredients_in_recipes"
ROSTER = "workers_on_shifts"
OPS = {
    "employees": "ID",
    "departments": "IUD",
    "ingredients": "IUD",
    "recipes": "ID",
    "shifts": "ID",
    LINES: "IU",
    "production": "IUD",
    ROSTER: "IUD",
}
LEDGER_COLUMNS = (
    "request_id batch_id sign recipe amount unit_cost employee "
    "shift_date department cost_change cost"
).split()
AS_WRITE_REQUESTS = """CREATE OR REPLACE VIEW write_requests AS
    SELECT *, '' AS name, '' AS surname, '' AS phone FROM correction_requests"""


class SerialCorrections:
    """Apply all batches and expose ``tables``, ``verdicts``, ``price_log`` and ``ledger``.

    Each table is a dict from primary key to non-key values. Inserted departments are stored
    separately and identified by manager, since their generated ids are arbitrary.
    """

    def __init__(self, data_dir: str) -> None:
        with create_duckdb_connection(data_dir) as connection:
            self.tables = {"new_departments": {}}
            for table in TABLES:
                rows, key_length = connection.table(table.name).fetchall(), len(
                    table.key
                )
                self.tables[table.name] = {
                    row[:key_length]: row[key_length:] for row in rows
                }
            connection.sql(AS_WRITE_REQUESTS)
            requests = connection.sql(specs.load("typed_requests")).order("request_id")
            batches = defaultdict(list)
            for row in requests.fetchall():
                request = dict(zip(requests.columns, row, strict=True))
                batches[request["batch_id"]].append(request)
        self.ever_used = defaultdict(set)
        for recipe, ingredient in self.tables[LINES]:
            self.ever_used[recipe].add(ingredient)
        self.price_log: list[tuple] = []
        self.ledger: list[tuple] = []
        self.verdicts = [
            (batch_id, *self.run(batch)) for batch_id, batch in batches.items()
        ]

    def rows(self, name: str) -> list[tuple]:
        return [(*key, *values) for key, values in self.tables[name].items()]

    def has(self, table: str, *key: object) -> bool:
        return key in self.tables[table]

    def put(self, table: str, key: tuple, values: tuple | None) -> None:
        self.before.setdefault((table, key), self.tables[table].pop(key, None))
        if values is not None:
            self.tables[table][key] = values

    def run(self, batch: list[dict]) -> tuple:
        """Apply a batch atomically and return (failed request id or None, net cost change)."""
        self.before, price_log_size, ledger_size = (
            {},
            len(self.price_log),
            len(self.ledger),
        )
        for request in batch:
            try:
                self.apply(request["target_table"], request["op"], request)
            except RuleViolationError:
                for (table, key), values in self.before.items():
                    self.put(table, key, values)
                del self.price_log[price_log_size:], self.ledger[ledger_size:]
                return request["request_id"], 0
        shifts = {
            key: old for (table, key), old in self.before.items() if table == "shifts"
        }
        current = self.tables["shifts"]
        return None, sum(
            get_cost(current.get(key)) - get_cost(old) for key, old in shifts.items()
        )

    def apply(self, table: str, op: str, req: dict) -> None:
        require(op in list(OPS.get(table, "")))
        shift = req["parsed_date"], req["department"]
        key = {
            "employees": (req["employee"],),
            "departments": (req["department"] if op == "U" else None,),
            "ingredients": (req["ingredient"],),
            "recipes": (req["recipe"],),
            "shifts": shift,
            LINES: (req["recipe"], req["ingredient"]),
            "production": (*shift, req["recipe"]),
            ROSTER: (req["employee"], req["parsed_date"]),
        }[table]
        old = self.tables[table].get(key)
        if op == "I":
            require(old is None and self.may_add(table, req, shift))
        elif old is None:
            return
        new = None if op == "D" else self.values(table, req, shift, old)
        if op == "D":
            self.release(table, key)
        if (table, op) == ("departments", "I"):
            table = "new_departments"
            key = (req["request_id"],)
        self.put(table, key, new)
        if table == LINES:
            self.ever_used[req["recipe"]].add(req["ingredient"])
        if (table, op) == ("ingredients", "U"):
            self.price_log.append((req["request_id"], *key, *old, *new))
        req_key = req["request_id"], req["batch_id"]
        if table == "shifts":
            self.ledger.append(
                (*req_key, 0, None, None, None, None, *shift, -get_cost(old), None)
            )
        for sign, values in (-1, old), (1, new):
            if values and table == ROSTER:
                entry = *req_key, sign, None, None, None, req["employee"]
                self.book(entry, (req["parsed_date"], *values), Decimal(10 * sign))
            if values and table == "production":
                unit_cost = self.unit_cost(req["recipe"])
                entry = *req_key, sign, req["recipe"], values[0], unit_cost, None
                self.book(
                    entry,
                    shift,
                    None if unit_cost is None else sign * unit_cost * values[0],
                )

    def may_add(self, table: str, req: dict, shift: tuple) -> bool:
        has_recipe = fits(req["recipe"]) and self.has("recipes", req["recipe"])
        has_ingredient = fits(req["ingredient"]) and self.has(
            "ingredients", req["ingredient"]
        )
        return {
            "employees": False,
            "departments": True,
            "ingredients": fits(req["ingredient"], 256),
            "recipes": fits(req["recipe"]),
            "shifts": req["parsed_date"] and self.has("departments", req["department"]),
            LINES: has_recipe and has_ingredient,
            "production": has_recipe and self.has("shifts", *shift),
            ROSTER: self.has("employees", req["employee"]),
        }[table]

    def values(self, table: str, req: dict, shift: tuple, old: tuple | None) -> tuple:
        """Validate an insert or update and return the row's new non-key values."""
        if table in ("ingredients", LINES, "production"):
            is_amount_omitted = table == LINES and req["number_status"] == "missing"
            require(is_amount_omitted or (req["parsed_number"] or 0) > 0)
            return (req["parsed_number"],)
        if table == "departments":
            require(req["employee"] is None or self.has("employees", req["employee"]))
            return old and old[0], req["employee"]
        if table == ROSTER:
            require(self.has("shifts", *shift))
            return (req["department"],)
        return (None,) if table == "shifts" else ()

    def release(self, table: str, key: tuple) -> None:
        """Apply the ON DELETE action (RESTRICT, CASCADE or SET NULL) to referencing rows."""
        if table == "shifts":
            require(all(row[:2] != key for row in self.tables["production"]))
            require(
                all(
                    (day, *dept) != key
                    for (_, day), dept in self.tables[ROSTER].items()
                )
            )
        if table == "recipes":
            require(all(row[2:] != key for row in self.tables["production"]))
        if table in ("recipes", "ingredients"):
            for line in list(self.tables[LINES]):
                if line[table == "ingredients"] == key[0]:
                    self.put(LINES, line, None)
        if table == "employees":
            require(all(row[:1] != key for row in self.tables[ROSTER]))
            for dept_table in ("departments", "new_departments"):
                for dept_id, dept_name, manager in self.rows(dept_table):
                    if manager == key[0]:
                        self.put(dept_table, (dept_id,), (dept_name, None))

    def unit_cost(self, recipe: str) -> Decimal | None:
        priced = [
            (
                self.tables[LINES][recipe, name][0] or 0,
                self.tables["ingredients"][name,][0],
            )
            for name in self.ever_used[recipe]
            if self.has(LINES, recipe, name) and self.has("ingredients", name)
        ]
        require(priced)
        weight = sum(amount for amount, _ in priced)
        return (
            cents(sum(amount * price for amount, price in priced) / weight)
            if weight
            else None
        )

    def book(self, entry: tuple, shift: tuple, delta: Decimal | None) -> None:
        if self.has("shifts", *shift):
            old_cost = get_cost(self.tables["shifts"][shift])
            new_cost = None if delta is None else cents(old_cost + delta)
            require(abs(new_cost or 0) < 1_000_000)
            self.put("shifts", shift, (new_cost,))
            self.ledger.append((*entry, *shift, (new_cost or 0) - old_cost, new_cost))


def get_cost(values: tuple | None) -> Decimal:
    return (values and values[0]) or Decimal(0)
