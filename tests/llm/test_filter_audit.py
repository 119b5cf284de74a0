import random
from fractions import Fraction
from itertools import permutations
from math import factorial

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, when

from plantledger.llm.filter_audit import (
    FILTER_AUDIT_SQL,
    audit_filters,
    shapley_weights,
    evaluate_text_filters,
)
from plantledger.llm.queries import filter_interaction_audit
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_sorted_rows


def make_numbered_words(count):
    return " ".join(f"w{i}" for i in range(count))


@pytest.mark.parametrize("players", [1, 2, 3, 5, 6])
def test_shapley_weights_give_mean_marginal_contribution(players):
    payoffs = [0, *random.Random(players).choices(range(10**18), k=2**players - 1)]
    contributions = [0] * players
    for order in permutations(range(players)):
        coalition = 0
        for player in order:
            contributions[player] += (
                payoffs[coalition | 1 << player] - payoffs[coalition]
            )
            coalition |= 1 << player
    shapley_values = [
        sum(w * v for w, v in zip(row, payoffs)) for row in shapley_weights(players)
    ]
    assert shapley_values == [
        Fraction(total, factorial(players)) for total in contributions
    ]


def test_each_filter_fails_just_past_its_threshold(spark):
    cases = [
        (1, make_numbered_words(200), ""),
        (2, make_numbered_words(199), "A"),
        (3, f"{make_numbered_words(100)}\x0b{make_numbered_words(100)}", ""),
        (4, f"{make_numbered_words(100)} {make_numbered_words(100)} w0", "B"),
        (5, "Z" + "é" * 49, "A"),
        (6, "Z" + "😀" * 48, "AC"),
        (7, make_numbered_words(200) + "|", "D"),
        (8, make_numbered_words(200), "E"),
        (9, None, "A"),
        (9, None, "A"),
        (10, "", "AE"),
        (None, "", "A"),
    ]
    failures_df = evaluate_text_filters(
        documents(spark, [case[:2] for case in cases]), "lang"
    )
    failed_filters = concat(*[when(col(name), name).otherwise("") for name in "ABCDE"])
    assert_same_rows(
        failures_df.select("doc_id", failed_filters).collect(),
        [case[::2] for case in cases],
    )


def test_two_filter_audit_matches_hand_computed_values(spark):
    rows = [
        ("p", True, True, True),
        ("p", True, None, False),
        ("p", False, False, True),
    ]
    failures_df = spark.createDataFrame(
        rows, "part string, x boolean, y boolean, rows boolean"
    )
    assert collect_sorted_rows(
        audit_filters(failures_df, "xy", {"lost": col("rows")})
    ) == [
        ("p", "xy", 1, 1, 2, 0, 1, 1, 3),
        ("p", "xy", 2, 1, 0, 1, 0, 0, 1),
        ("p", "yx", 1, 2, 1, 0, 0, 1, 1),
        ("p", "yx", 2, 1, 1, 1, 1, 0, 3),
    ]
    assert audit_filters(failures_df.limit(0), "xy").isEmpty()


def test_audit_matches_brute_force_over_all_filter_orders(spark, tmp_path):
    rng = random.Random(3)

    def make_text():
        text = generate_text(rng.randrange(12), rng.choice([30, 210]))
        text = " ".join([text] * rng.choice([1, 1, 3])) + rng.choice(["", "", " 5%"])
        return text.title() if rng.random() < 0.3 else text

    rows = [*[(doc_id, make_text()) for doc_id in range(300)], *make_edge_case_rows()]
    sources = rng.choices(["web", "books", "", None], [6, 2, 1, 1], k=len(rows))
    labelled_ids = [None, *rng.choices(range(320), k=250)]
    label_columns = {
        name: rng.choices([0, 1, None], k=len(labelled_ids))
        for name in ("quality", "toxic")
    }
    ids, texts = zip(*rows)
    tables = {
        "documents": pa.table(
            {"doc_id": ids, "text": texts, "source": sources, "part": ids}
        ),
        "labels": pa.table(
            {"doc_id": labelled_ids, **label_columns, "A": labelled_ids}
        ),
    }
    with duckdb.connect() as connection:
        for name, table in tables.items():
            pq.write_table(table, tmp_path / f"{name}.parquet")
            connection.register(name, table)
        expected = connection.sql(FILTER_AUDIT_SQL)
        audit_df = filter_interaction_audit(spark, str(tmp_path))
        assert audit_df.columns == expected.columns and len(expected) == 3 * 600
        assert_same_rows(audit_df.collect(), expected.fetchall())
