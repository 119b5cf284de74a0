"""Reference implementation of the write-batch replay that applies one request at a time."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from plantledger import specs
from plantledger.schema import TABLES
from tests.support import create_duckdb_connection


class RuleViolationError(Exception):
    """Raised when a request violates a constraint or business rule."""


def require(condition: object) -> None:
    if not condition:
        raise RuleViolationError


def fits(text: str | None, max_length: int = 32) -> bool:
    return text is not None and len(text) <= max_length


def cents(value: Decimal) -> Decimal:
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


class SerialDatabase:
    """In-memory tables, each a dict from primary key (the leading columns) to non-key values."""

    def __init__(self, data_dir: str) -> None:
        with create_duckdb_connection(data_dir) as connection:
            self.tables = {
                table.name: {
                    row[: len(table.key)]: row[len(table.key) :]
                    for row in connection.table(table.name).fetchall()
                }
                for table in TABLES
            }
            requests = connection.sql(specs.load("typed_requests")).order("request_id")
            self.requests = [
                dict(zip(requests.columns, row, strict=True))
                for row in requests.fetchall()
            ]
        dept_ids = [
            key[-1] for name in ("departments", "shifts") for key in self.tables[name]
        ]
        self.last_id = {
            "employees": max(self.tables["employees"], default=(0,))[0],
            "departments": max([0, *dept_ids]),
        }

    def rows(self, name: str) -> list[tuple]:
        return [(*key, *values) for key, values in self.tables[name].items()]

    def replay(self) -> set[int]:
        """Apply all batches, ordered by first request, and return the accepted batch ids."""
        batches: dict[int, list[dict]] = {}
        for request in self.requests:
            batches.setdefault(request["batch_id"], []).append(request)
        accepted = set()
        for batch_id, requests in batches.items():
            for request in requests:
                if request["op"] == "I" and request["target_table"] in self.last_id:
                    self.last_id[request["target_table"]] += 1
                    request["new_id"] = self.last_id[request["target_table"]]
            snapshot = {name: dict(rows) for name, rows in self.tables.items()}
            try:
                for request in requests:
                    handler = {
                        "I": self.insert,
                        "U": self.update,
                        "D": self.delete,
                    }.get(request["op"])
                    require(handler)
                    handler(request["target_table"], request)
                accepted.add(batch_id)
            except RuleViolationError:
                self.tables = snapshot
        return accepted

    def has(self, table: str, *key: object) -> bool:
        return key in self.tables[table]

    def insert(self, table: str, req: dict) -> None:
        shift = (req["parsed_date"], req["department"])
        number = req["parsed_number"]
        if table == "employees":
            require(
                fits(req["name"])
                and fits(req["surname"])
                and fits(req["phone"] or "", 16)
            )
            key = (req["new_id"],)
            values = (req["name"], req["surname"], req["phone"])
        elif table == "departments":
            require(fits(req["name"] or "") and self.is_manager_known(req))
            key = (req["new_id"],)
            values = (req["name"], req["employee"])
        elif table == "ingredients":
            require(fits(req["ingredient"], 256) and (number or 0) > 0)
            key, values = (req["ingredient"],), (number,)
        elif table == "recipes":
            require(fits(req["recipe"]))
            key, values = (req["recipe"],), ()
        elif table == "shifts":
            require(req["parsed_date"] and self.has("departments", req["department"]))
            key, values = shift, (None,)
        elif table == "ingredients_in_recipes":
            self.check_amount(req)
            require(fits(req["recipe"]) and fits(req["ingredient"]))
            require(
                self.has("recipes", req["recipe"])
                and self.has("ingredients", req["ingredient"])
            )
            key = (req["recipe"], req["ingredient"])
            values = (number,)
        elif table == "production":
            require(fits(req["recipe"]) and (number or 0) > 0)
            require(self.has("recipes", req["recipe"]) and self.has("shifts", *shift))
            key, values = (*shift, req["recipe"]), (number,)
            unit_cost = self.unit_cost(req["recipe"])
            if unit_cost is not None:
                self.book(shift, cents(unit_cost * number))
        else:
            require(table == "workers_on_shifts")
            require(
                self.has("employees", req["employee"]) and self.has("shifts", *shift)
            )
            key = (req["employee"], req["parsed_date"])
            values = (req["department"],)
            self.book(shift, 10)
        require(not self.has(table, *key))
        self.tables[table][key] = values

    def update(self, table: str, req: dict) -> None:
        if table == "departments":
            key, value = (req["department"],), req["employee"]
            require(self.is_manager_known(req) or not self.has(table, *key))
        else:
            require(table == "ingredients_in_recipes")
            self.check_amount(req)
            key = (req["recipe"], req["ingredient"])
            value = req["parsed_number"]
        if self.has(table, *key):
            self.tables[table][key] = (*self.tables[table][key][:-1], value)

    def delete(self, table: str, req: dict) -> None:
        key_by_table = {
            "employees": (req["employee"],),
            "ingredients": (req["ingredient"],),
            "recipes": (req["recipe"],),
            "shifts": (req["parsed_date"], req["department"]),
        }
        if table in key_by_table and not self.has(table, *key_by_table[table]):
            return
        if table == "employees":
            require(
                all(
                    key[0] != req["employee"]
                    for key in self.tables["workers_on_shifts"]
                )
            )
            self.remove(table, 0, req["employee"])
            for dept_id, name, manager in self.rows("departments"):
                if manager == req["employee"]:
                    self.tables["departments"][dept_id,] = (name, None)
        elif table == "departments":
            dept_ids = [
                row[0]
                for row in self.rows(table)
                if req["name"] and row[1] == req["name"]
            ]
            require(all(key[1] not in dept_ids for key in self.tables["shifts"]))
            for dept_id in dept_ids:
                self.remove(table, 0, dept_id)
        elif table == "ingredients":
            self.remove(table, 0, req["ingredient"])
            self.remove("ingredients_in_recipes", 1, req["ingredient"])
        elif table == "recipes":
            require(all(key[2] != req["recipe"] for key in self.tables["production"]))
            self.remove(table, 0, req["recipe"])
            self.remove("ingredients_in_recipes", 0, req["recipe"])
        else:
            shift = (req["parsed_date"], req["department"])
            require(
                table == "shifts"
                and all(k[:2] != shift for k in self.tables["production"])
            )
            require(all(row[1:] != shift for row in self.rows("workers_on_shifts")))
            self.tables[table].pop(shift, None)

    def remove(self, table: str, key_index: int, value: object) -> None:
        self.tables[table] = {
            k: v for k, v in self.tables[table].items() if k[key_index] != value
        }

    def is_manager_known(self, req: dict) -> bool:
        return req["employee"] is None or self.has("employees", req["employee"])

    def check_amount(self, req: dict) -> None:
        require(req["number_status"] == "missing" or (req["parsed_number"] or 0) > 0)

    def unit_cost(self, recipe: str) -> Decimal | None:
        lines = [row for row in self.rows("ingredients_in_recipes") if row[0] == recipe]
        require(lines)
        prices = self.tables["ingredients"]
        priced = [
            (amount or 0, prices[name,][0])
            for _, name, amount in lines
            if (name,) in prices
        ]
        weight = sum(amount for amount, _ in priced)
        return (
            cents(sum(amount * price for amount, price in priced) / weight)
            if weight
            else None
        )

    def book(self, shift: tuple, amount: Decimal) -> None:
        self.tables["shifts"][shift] = (
            (self.tables["shifts"][shift][0] or 0) + amount,
        )
