"""Reference implementation that serially applies the three CDC feeds to rows and shift costs."""

from __future__ import annotations

from decimal import Decimal

from tests.serial_database import SerialDatabase, cents
from tests.support import run_duckdb_query

FEEDS = ("production_changes", "roster_changes", "price_changes")


class SerialFeeds(SerialDatabase):
    """Table state after all changes. ``verdicts`` maps (feed, seq) to whether it was accepted."""

    def __init__(self, data_dir: str) -> None:
        super().__init__(data_dir)
        self.lines: dict[str, list] = {}
        for recipe, ingredient, amount in self.rows("ingredients_in_recipes"):
            if self.has("ingredients", ingredient):
                self.lines.setdefault(recipe, []).append((ingredient, amount or 0))
        changes = {
            (row[0], rank): row[2:]
            for rank, feed in enumerate(FEEDS)
            for row in run_duckdb_query(data_dir, f"FROM {feed}")
        }
        handlers = (self.change_output, self.change_roster, self.change_price)
        self.verdicts = {
            (FEEDS[rank], seq): handlers[rank](*changes[seq, rank])
            for seq, rank in sorted(changes)
        }

    def change_output(self, op: str, *images: object) -> bool:
        def is_valid(
            sign: int, day: object, dept_id: int, recipe: str, amount: Decimal
        ) -> bool:
            parents_exist = self.has("shifts", day, dept_id) and self.has(
                "recipes", recipe
            )
            return recipe in self.lines and (sign < 0 or (parents_exist and amount > 0))

        deltas = self.write("production", op, images, is_valid)
        for sign, day, dept_id, recipe, amount in deltas:
            lines, prices = self.lines[recipe], self.tables["ingredients"]
            weight = sum(quantity for _, quantity in lines)
            cost = sum(quantity * prices[name,][0] for name, quantity in lines)
            self.post(
                (day, dept_id), sign * amount * cents(cost / weight) if weight else None
            )
        return bool(deltas)

    def change_roster(self, op: str, *images: object) -> bool:
        def is_valid(sign: int, employee: int, *shift: object) -> bool:
            return sign < 0 or (
                self.has("employees", employee) and self.has("shifts", *shift)
            )

        deltas = self.write("workers_on_shifts", op, images, is_valid)
        for sign, _, day, dept_id in deltas:
            self.post((day, dept_id), Decimal(10 * sign))
        return bool(deltas)

    def change_price(self, ingredient: str, price: Decimal | None) -> bool:
        if is_accepted := self.has("ingredients", ingredient) and (price or 0) > 0:
            self.tables["ingredients"][ingredient,] = (price,)
        return is_accepted

    def write(self, table: str, op: str, images: tuple, is_valid) -> list[tuple]:
        """Apply a change and return signed deltas with the stored values, or [] if rejected."""
        rows = self.tables[table]
        old = images[: len(images) // 2]
        new = images[len(images) // 2 :]
        deltas = {
            "I": [(1, *new)],
            "D": [(-1, *old)],
            "U": [(-1, *old), (1, *new)],
        }.get(op, [])
        if not deltas or any(None in delta or not is_valid(*delta) for delta in deltas):
            return []
        old_key = None if op == "I" else old[:-1]
        if (old_key and old_key not in rows) or (
            op != "D" and old_key != new[:-1] and new[:-1] in rows
        ):
            return []
        if old_key:
            deltas[0] = (-1, *old_key, *rows.pop(old_key))
        if op != "D":
            rows[new[:-1]] = new[-1:]
        return deltas

    def post(self, shift: tuple, delta: Decimal | None) -> None:
        if self.has("shifts", *shift):
            (cost,) = self.tables["shifts"][shift]
            self.tables["shifts"][shift] = (
                None if delta is None else cents((cost or 0) + delta),
            )
