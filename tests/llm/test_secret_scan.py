"""All keys, tokens and passwords in this module are synthetic test data."""

import hashlib
import importlib
import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, size

from plantledger.llm import queries
from plantledger.llm.secret_scan import (
    ALPHABET,
    build_corpus_samples,
    fit_randomness_model,
    scan_secrets,
)
from plantledger.llm.tables import read_table
from tests.llm.corpus import collect_by_id, documents, make_edge_case_rows

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def naive_spans(text):
    by_kind = {
        "assign": [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
            if len(m[2]) >= 8
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    }
    spans = [
        (kind, *match.span()) for kind, matches in by_kind.items() for match in matches
    ]
    serialized = ",".join(
        "%s:%d:%d" % span for span in sorted(spans, key=lambda span: span[1])
    )
    return (
        *map(len, by_kind.values()),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def test_known_patterns_match_naive_reference_including_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    parts = ["token=", "SeCrEt", "ſecret=", "api_key': '", " = ", "AKIA", "ZZ99ZZ"]
    parts += ["0123456789abcdef", *'😀 \n"x']
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)]
    rows = [
        *enumerate([*texts, "é passwd: made-up-1 " * 20_000]),
        *make_edge_case_rows(),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = Counter(
        (
            *row[:-1],
            ",".join(s for s in row.spans.split(",") if not s.startswith("random")),
        )
        for row in queries.secret_scan(spark, str(tmp_path)).collect()
    )
    assert actual == Counter((n, *naive_spans(text or "")) for n, text in rows)


def test_distinguishes_unseen_random_tokens_from_identifiers(spark, sample):
    docs = read_table(spark, sample, "documents")
    rng = random.Random(2)
    model = fit_randomness_model(build_corpus_samples(docs.filter("doc_id % 2 = 0")))
    held_out_text = " ".join(
        row.text for row in docs.filter("doc_id % 2 = 1").collect()
    )
    words = re.findall(r"(?<= )[a-z]{6,}(?= )", held_out_text)
    names = [rng.choice("_-/").join(rng.sample(words, 3)) for _ in range(200)]
    names += ["".join(rng.sample(words, 3)).title() for _ in range(100)] + [
        "4000123412341234"
    ]
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 44)))
        for _ in range(300)
    ]
    actual = collect_by_id(
        scan_secrets(
            documents(spark, enumerate(f"é {t}." for t in keys + names)), model
        )
    )
    detected = [
        list(map(tuple, actual[n].spans)) == [(2, 2 + len(key), "random")]
        for n, key in enumerate(keys)
    ]
    assert sum(detected) >= 0.97 * len(keys)
    assert sum(
        bool(row.spans) for n, row in actual.items() if n >= len(keys)
    ) <= 0.01 * len(names)

    modules = "argparse ast asyncio logging.handlers numpy pyarrow.compute socket ssl unittest"
    symbols = {
        name
        for module in modules.split()
        for name in dir(importlib.import_module(module))
    }
    benign = [
        "ObjectMapperFactory",
        "cryptographically",
        *(n for n in symbols if len(n) >= 16),
    ]
    flagged = scan_secrets(documents(spark, enumerate(benign)), model).filter(
        size("spans") > 0
    )
    false_positives = [benign[row.doc_id] for row in flagged.collect()]
    assert (
        len(benign) > 200
        and len(false_positives) <= 0.01 * len(benign)
        and not {*false_positives} & {*benign[:2]}
    )


def test_log_odds_match_naive_markov_models(spark):
    samples = [
        ("aZ9kQ2xaZ", True),
        ("k9Qa", True),
        ("make_a_cake", False),
        ("take9", False),
    ]
    model = fit_randomness_model(
        spark.createDataFrame(samples, "token string, is_random boolean")
    )

    def log_prob(bigram, label):
        bigrams = [
            b
            for token, is_random in samples
            if is_random == label
            for b in pairwise(token)
        ]
        prefix_count = sum(first == bigram[0] for first, _ in bigrams)
        return math.log(
            (bigrams.count(bigram) + 0.5) / (prefix_count + 0.5 * len(ALPHABET))
        )

    tokens = ["aZ9", "cake", "Q2xake_", "a", "--"]
    scored = documents(spark, enumerate(tokens)).select(
        "doc_id", model.log_odds(col("text"))
    )
    expected = [
        sum(log_prob(b, True) - log_prob(b, False) for b in pairwise(t)) for t in tokens
    ]
    assert [odds for _, odds in sorted(scored.collect())] == pytest.approx(
        expected, abs=1e-3
    )


def test_training_labels_determine_flagged_tokens(spark):
    rows = [("ab" * 50, True), ("cd" * 50, False), (None, True), ("ef" * 50, None)]
    model = fit_randomness_model(
        spark.createDataFrame(rows, "token string, is_random boolean")
    )
    (row,) = scan_secrets(
        documents(spark, [(1, f"{'cd' * 8} {'ab' * 8} {'ef' * 8}")]), model
    ).collect()
    assert list(map(tuple, row.spans)) == [(17, 33, "random")]


def test_handles_empty_table(spark):
    docs = documents(spark, [])
    assert scan_secrets(
        docs, fit_randomness_model(build_corpus_samples(docs))
    ).isEmpty()
