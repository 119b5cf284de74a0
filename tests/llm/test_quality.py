import random
import re
from collections import Counter

import pytest

from plantledger.llm import queries
from plantledger.llm.quality import ABSTAIN, BAD, GOOD, LabelModel, evaluate_quality
from plantledger.llm.tables import read_table
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def naive_metrics(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeats = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)}
    )
    failed = len(words) < 20 or 100 * repeats > 30 * len(words)
    symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def test_metrics_match_naive_reference_including_edge_cases(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "b ", "b\n", "\n", " \n", "😀\xa0#\t", "<é>\r\n", "\x1c "]
    texts = [
        "".join(rng.choices(parts[: rng.randint(1, 9)], k=rng.randint(0, 150)))
        for _ in range(200)
    ]
    boundary_text = (
        f"{generate_text(1, 15)} < {generate_text(2, 68)} > {generate_text(1, 15)}"
    )
    rows = [
        *enumerate([*texts, boundary_text, "again and " * 50_000]),
        *make_edge_case_rows(),
    ]
    actual = (
        evaluate_quality(documents(spark, rows))
        .select("doc_id", *COUNT_COLUMNS, "base_failed", "kept")
        .collect()
    )
    expected = Counter((n, *naive_metrics(text or "")) for n, text in rows)
    assert Counter(row[:-1] for row in actual) == expected
    assert not any(row.kept and row.base_failed for row in actual)


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(2)
    accuracies = [0.95, 0.9, 0.85, 0.7, 0.55]
    pattern_counts = Counter()
    for _ in range(20_000):
        correct, incorrect = (GOOD, BAD) if rng.random() < 0.7 else (BAD, GOOD)
        votes = (
            correct if rng.random() < accuracy else incorrect for accuracy in accuracies
        )
        pattern_counts[
            tuple(vote if rng.random() < 0.8 else ABSTAIN for vote in votes)
        ] += 1
    model = LabelModel.fit(pattern_counts, len(accuracies))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.03)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.posterior([GOOD, ABSTAIN, ABSTAIN, BAD, BAD]) > 0.5
    assert model.posterior([BAD, BAD, ABSTAIN, GOOD, GOOD]) < 0.5


def test_predictions_match_unseen_labels(spark, sample):
    labels = read_table(spark, sample, "labels").selectExpr(
        "doc_id", "quality = 1 AS is_good"
    )
    evaluated = queries.quality_rules(spark, sample).filter("NOT base_failed")
    rows = evaluated.join(labels, "doc_id").collect()
    for label in (True, False):
        is_correct = [row.kept == label for row in rows if row.is_good == label]
        assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_clean_corpus_is_mostly_retained(spark, sample):
    good_labels = read_table(spark, sample, "labels").filter("quality = 1")
    evaluated = evaluate_quality(
        read_table(spark, sample, "documents").join(good_labels, "doc_id")
    )
    is_kept = [row.kept for row in evaluated.filter("NOT base_failed").collect()]
    assert sum(is_kept) >= 0.98 * len(is_kept) > 0


def test_handles_empty_table(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
