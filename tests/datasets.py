"""Small datasets. All people, phone numbers and corrupted text are made up for the tests."""

from __future__ import annotations

import itertools
import random
from collections.abc import Sequence
from datetime import timedelta

from tests.support import NOON, day


def make_small_plant() -> dict[str, list]:
    """Build a dataset of one department and three shifts whose stored costs can be checked by hand.

    A batch of pudding weighs 11 kg and costs 68.90, or 6.26 per kg; smoked ham costs 15.12 per kg.
    """
    return {
        "employees": [(1, "Orla", "Finch", None), (2, "Tam", "Reed", None)],
        "departments": [(1, "A", 1)],
        "ingredients": [
            ("leg", "14.00"),
            ("oats", "0.75"),
            ("onion", "3.00"),
            ("pepper", "60.00"),
            ("stock", "8.20"),
            ("suet", "19.90"),
        ],
        "recipes": [("pudding",), ("smoked ham",)],
        "ingredients_in_recipes": [
            ("pudding", "oats", "6"),
            ("pudding", "stock", "3"),
            ("pudding", "suet", "2"),
            ("smoked ham", "leg", "2"),
            ("smoked ham", "pepper", "0.05"),
        ],
        "shifts": [(day(1), 1, "773.08"), (day(2), 1, "511.74"), (day(3), 1, "250.65")],
        "production": [
            (day(1), 1, "pudding", "120.30"),
            (day(2), 1, "pudding", "80.15"),
            (day(3), 1, "pudding", "40.04"),
        ],
        "workers_on_shifts": [(1, day(1), 1), (2, day(1), 1), (1, day(2), 1)],
    }


NON_BMP_CHAR = "\U0001f356"
EDGE_CASE_TEXTS = [
    "",
    " ",
    "pâté",
    "pâté",
    "～",
    NON_BMP_CHAR * 32,
    "x" * 33,
    "5% 'a'\"\\",
]
EMPLOYEE_IDS = [-3, 0, *range(1, 12), 2**40]
DEPARTMENT_IDS = [0, 1, 2, 3, 5, 8, 2**35]
DAYS = [day(1) - timedelta(days_ago) for days_ago in (0, 1, 2, 3, 5, 40, 121, 122, 123)]
NAMES = [
    "Belvan",
    "Belvan",
    "Belvan",
    "belvan",
    "Belvan ",
    "Orla",
    "A",
    "B",
    *EDGE_CASE_TEXTS,
]
RECIPE_NAMES = [
    "hearth sausage",
    "brine",
    "mince",
    "pie",
    "roll",
    "stew",
    "weightless",
    *EDGE_CASE_TEXTS,
]
INGREDIENT_NAMES = [
    "curing salt",
    "white pepper",
    "leg",
    "fat",
    "ice",
    "brine",
    "mince",
    "pie",
    *EDGE_CASE_TEXTS,
]
# Odd-cent prices times quarter and half amounts produce many exact half-cent rounding ties.
PRICES = [
    "0.50",
    "5.14",
    "0.03",
    "0.01",
    "20.00",
    "10.50",
    "100.00",
    "9999.99",
    "0.00",
    "-0.50",
]
AMOUNTS = [
    "0.25",
    "0.25",
    "0.50",
    "0.50",
    "0.75",
    "1.00",
    "1.10",
    "1.50",
    "90.00",
    "0.00",
    "-1.00",
]
BAD_DATES = [
    None,
    "",
    " ",
    "2017-02-29",
    "31.04.2017",
    "2017-8-1",
    "2017-08-01 24:00:00",
    "2017-08-01 ",
    "2017-08-01\n",
    "01.08.2017 10:60:00",
    "2017-08-01T10:00:00",
    "0000-01-01",
    "01.08.20171",
    "٢٠١٧-08-01",
    "29.02.2016",
    "1582-10-10",
    "0001-01-01",
    "9999-12-31 23:59:59",
]
BAD_NUMBERS = [
    None,
    "",
    " ",
    "1,5",
    "1e2",
    "1.",
    "-",
    ".",
    "+1",
    "1\n",
    "١",
    "0.004",
    "0.005",
    "-.005",
    "9999.994" + "9" * 60,
    "9999.995",
    "-9999.995",
    "9" * 50,
    "0" * 50 + "7.5",
    ".5",
    "-0",
    "10000",
]


def make_dirty_tables(seed: int) -> dict[str, list]:
    """Generate low-cardinality tables with key collisions, orphan rows and balances that cross zero."""
    rng = random.Random(seed)
    choice = rng.choice

    def sample_values(values: Sequence, fraction: float = 0.8) -> list:
        return [value for value in values if rng.random() < fraction]

    def sample_keys(fraction: float, *domains: Sequence) -> list[tuple]:
        return sample_values(list(itertools.product(*domains)), fraction)

    recipe_lines = [
        (
            recipe,
            ingredient,
            None if recipe == "weightless" else choice([None, *AMOUNTS]),
        )
        for recipe, ingredient in sample_keys(0.25, RECIPE_NAMES[:-2], INGREDIENT_NAMES)
    ]
    duplicate_recipe_lines = [
        ("twin", *line[1:]) for line in recipe_lines if line[0] == "hearth sausage"
    ]
    return {
        "employees": [
            (
                id_,
                choice(NAMES),
                choice(NAMES),
                choice([None, "", "555 0100", "555 0101", "5" * 17]),
            )
            for id_ in sample_values(EMPLOYEE_IDS)
        ],
        "departments": [
            (
                id_,
                choice([None, "", "A", "A", "B", "x" * 33]),
                choice([None, *EMPLOYEE_IDS]),
            )
            for id_ in sample_values([*DEPARTMENT_IDS, 20, 21])
        ],
        "ingredients": [
            (name, choice(PRICES))
            for name in sample_values([*INGREDIENT_NAMES, "y" * 257])
        ],
        "recipes": [(name,) for name in sample_values(RECIPE_NAMES)],
        "ingredients_in_recipes": recipe_lines + duplicate_recipe_lines,
        "shifts": [
            (*shift, choice([None, "0.00", "0.01", "-0.02", "-10.00", "999999.99"]))
            for shift in sample_keys(0.8, DAYS, DEPARTMENT_IDS[1:])
        ],
        "production": [
            (*key, choice(AMOUNTS))
            for key in sample_keys(0.15, DAYS, DEPARTMENT_IDS, RECIPE_NAMES[:-4])
        ],
        "workers_on_shifts": [
            (*key, choice(DEPARTMENT_IDS))
            for key in sample_keys(0.5, EMPLOYEE_IDS[3:], DAYS)
        ],
        "production_changes": _make_change_feed(
            rng, 500, [DAYS[:3], DEPARTMENT_IDS[:4], RECIPE_NAMES[:8], AMOUNTS]
        ),
        "roster_changes": _make_change_feed(
            rng, 150, [EMPLOYEE_IDS, DAYS[2:6], DEPARTMENT_IDS]
        ),
        "price_changes": _shuffle_with_duplicates(
            rng,
            [
                (
                    seq,
                    NOON,
                    choice([*INGREDIENT_NAMES, *INGREDIENT_NAMES[:2] * 12]),
                    choice([None, *PRICES]),
                )
                for seq in rng.sample(range(-5, 600), 300)
            ],
        ),
        "write_requests": make_dirty_requests(rng, 700),
    }


def make_dirty_requests(
    rng: random.Random, count: int, dirty_rate: float = 0.12
) -> list[dict]:
    """Generate interleaved batches of write requests, with every field set regardless of target table."""
    parent_tables = ["employees", "departments", "ingredients", "recipes", "shifts"]
    child_tables = ["ingredients_in_recipes", "production", "workers_on_shifts"]
    statements = [
        *[("I", table) for table in parent_tables + child_tables * 2] * 2,
        *[("D", table) for table in parent_tables],
        *[("U", table) for table in ("departments", "ingredients_in_recipes")] * 2,
    ]
    dates = [
        date.strftime(fmt) for date in DAYS for fmt in ("%Y-%m-%d", "%d.%m.%Y 14:30:00")
    ]

    def pick_value(valid_values: Sequence, dirty_values: Sequence) -> object:
        return rng.choice(dirty_values if rng.random() < dirty_rate else valid_values)

    requests = []
    for i in range(count):
        op, table = pick_value(
            statements, [("i", "shifts"), ("I", "deliveries"), ("D", "production")]
        )
        requests.append(
            {
                "request_id": 3 * i,
                "batch_id": i // 2 + rng.randrange(3),
                "target_table": table,
                "op": op,
                "employee": pick_value([*EMPLOYEE_IDS, 2**40 + 1, 2**40 + 2], [None]),
                "department": pick_value(
                    [*DEPARTMENT_IDS, 2**35 + 1, 2**35 + 2], [None]
                ),
                "name": pick_value(["A", "B", "Orla"], [None, *EDGE_CASE_TEXTS]),
                "surname": pick_value(["Finch"], [None, *EDGE_CASE_TEXTS]),
                "phone": pick_value([None, "555 0100"], EDGE_CASE_TEXTS),
                "recipe": pick_value(
                    [*RECIPE_NAMES[:7], "new pie", "new roll"], [None, *EDGE_CASE_TEXTS]
                ),
                "ingredient": pick_value(
                    [*INGREDIENT_NAMES[:8], "sage"], [None, "y" * 257, *EDGE_CASE_TEXTS]
                ),
                "date_text": pick_value(dates, BAD_DATES),
                "number_text": pick_value(AMOUNTS[:-2], BAD_NUMBERS),
            }
        )
    rng.shuffle(requests)
    return requests


def _make_change_feed(
    rng: random.Random, count: int, domains: list[list]
) -> list[tuple]:
    def make_row_image() -> list:
        return [
            None if rng.random() < 0.01 else rng.choice(domain) for domain in domains
        ]

    ops = [*"IUD" * 12, "u", "X", "I "]
    changes = [
        (
            seq,
            NOON - timedelta(hours=rng.randrange(300)),
            rng.choice(ops),
            *make_row_image(),
            *make_row_image(),
        )
        for seq in rng.sample(range(-5, 600), count)
    ]
    return _shuffle_with_duplicates(rng, changes)


def _shuffle_with_duplicates(rng: random.Random, changes: list[tuple]) -> list[tuple]:
    """Return the changes in random order, with 10% of them duplicated."""
    events = changes + rng.sample(changes, len(changes) // 10)
    rng.shuffle(events)
    return events
