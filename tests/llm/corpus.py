"""Small synthetic corpora and naive reference implementations for testing the operators."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Mapping, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

# Syllables of two synthetic languages.
SYLLABLES = {
    "north": "th er on an st ing ble wh ed or ly nd".split(),
    "south": "ción que ña ado mente ez ía bo ga ll ue ja".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row document key member item label lines count score kept words spans rank".split()
)


def generate_text(seed: Hashable, num_words: int, language: str = "north") -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Replace the words at the given positions with prefixed versions of themselves."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{words[position]}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang) rows.

    Extra columns are added whose names conflict with the operators' internal columns.
    """
    rows = [(*row, None)[:3] for row in rows]
    column_types = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return null, empty, whitespace-only, duplicate, null-ID and very long documents."""
    duplicate_row = (first_id + 3, generate_text("twice", 60))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\r\n\x0b\x0c"),
        duplicate_row,
        duplicate_row,
        (None, generate_text("no id", 60)),
        (
            first_id + 4,
            "\n".join(generate_text(("long", line), 100) for line in range(600)),
        ),
    ]


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int | None, Row]:
    """Collect rows into a dict keyed by ID, asserting that rows with the same ID are equal."""
    rows_by_id: dict[int | None, Row] = {}
    for row in df.collect():
        assert rows_by_id.setdefault(row[id_column], row) == row
    return rows_by_id


def shingle_set(text: str | None) -> set[tuple[bytes, ...]]:
    """Return the five-word shingles of a text. A shorter, non-blank text forms a single shingle."""
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def naive_component_labels(texts: Mapping) -> dict:
    """Map each key to the smallest key in its connected component.

    Two texts are connected if the Jaccard similarity of their shingles is at least 0.75.
    """
    shingles, labels = {key: shingle_set(text) for key, text in texts.items()}, {
        key: key for key in texts
    }
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        num_shared = len(shingles_a & shingles_b)
        if (
            num_shared
            and labels[a] != labels[b]
            and 4 * num_shared >= 3 * len(shingles_a | shingles_b)
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return labels
