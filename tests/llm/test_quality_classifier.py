import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plantledger.llm import quality_classifier as classifier
from plantledger.llm.network import fit_temperature, train_network
from plantledger.llm.queries import quality_classifier
from plantledger.llm.random_indexing import WordVectors, fit_word_vectors, index_vectors
from plantledger.llm.words import split_on_whitespace
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
)


def hashes_of(text):
    return split_on_whitespace(
        pa.array([(text or "").encode()]), fold_case=False
    ).hashes


def make_labelled_corpus(size):
    """Yield (doc_id, text, quality) rows, with synthetically corrupted low-quality texts."""
    corruptions = [
        lambda words: " | ".join(words),
        lambda words: " ".join(f"{word.upper()}!!" for word in words),
        lambda words: " ".join(words[:2] * (len(words) // 2)),
    ]
    for doc_id in range(size):
        text = generate_text(doc_id, random.Random(doc_id).randint(40, 200))
        is_good = doc_id % 4 > 0
        yield doc_id, text if is_good else corruptions[doc_id % 3](text.split()), int(
            is_good
        )


def test_word_vectors_match_naive_context_window_sum(spark):
    texts = [
        generate_text(1, 30),
        generate_text(2, 3),
        "alone",
        None,
        generate_text(1, 30),
        "go " * 400,
    ]
    expected = np.zeros((300, 16))
    for hashes in map(hashes_of, texts):
        for i, offset in np.ndindex(len(hashes), 5):
            if offset != 2 and 0 <= i + offset - 2 < len(hashes):
                for dimension, value in index_vectors(
                    hashes[[i + offset - 2]], offset - 2, 16
                ):
                    expected[int(hashes[i]) % 300, dimension[0]] += value
    expected /= np.maximum(np.linalg.norm(expected, axis=1, keepdims=True), 1)
    vectors = fit_word_vectors(
        documents(spark, enumerate(texts)), rows=300, dimensions=16
    )
    assert np.allclose(vectors.table, expected, atol=1e-6)


def test_pooling_covers_every_word():
    table = np.random.default_rng(0).standard_normal((50, 4)).astype(np.float32)
    texts = [generate_text(1, 5000), "", generate_text(2, 7)]
    pooled = WordVectors(table).pooled(pa.array([text.encode() for text in texts]))
    assert not pooled[1].any()
    for i in (0, 2):
        rows = hashes_of(texts[i]) % 50
        count_features = np.log1p(len(rows)), len(set(rows)) / len(rows)
        expected = [
            *table[rows].mean(axis=0),
            *table[rows].std(axis=0),
            *count_features,
        ]
        assert np.allclose(pooled[i], expected, atol=1e-4)


def test_network_learns_nonlinear_function_and_is_calibrated():
    rng = np.random.default_rng(0)
    inputs = rng.standard_normal((12_000, 2))
    true_probs = 1 / (1 + np.exp(-3 * inputs[:, 0] * inputs[:, 1]))
    labels = (rng.random(len(inputs)) < true_probs).astype(float)
    scores = train_network(inputs[:10_000], labels[:10_000]).probabilities(
        inputs[10_000:]
    )
    assert np.mean(np.abs(scores - true_probs[10_000:])) < 0.04


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_held_out_documents_are_classified_correctly_despite_flipped_labels(
    spark, tmp_path
):
    corpus = list(make_labelled_corpus(600))
    held_out = {
        doc_id for doc_id, _, _ in corpus if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    rows = [row[:2] for row in corpus] + make_edge_case_rows()
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    flipped_labels = [
        {"doc_id": n, "quality": label ^ (n in held_out)} for n, _, label in corpus
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")

    result = quality_classifier(spark, str(tmp_path))
    scored = collect_by_id(result)
    assert result.count() == len(rows)
    assert {doc_id for doc_id, _, _ in corpus if scored[doc_id].held_out} == held_out
    assert (
        np.mean(
            [scored[n].predicted == label for n, _, label in corpus if n in held_out]
        )
        > 0.97
    )
    assert all(
        0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scored.values()
    )
    assert scored[9000].score == scored[9001].score == scored[9002].score


def test_training_caps_examples_and_drops_invalid_or_conflicting_labels(
    spark, monkeypatch
):
    seen = []
    monkeypatch.setattr(
        classifier, "train_network", lambda _, labels: seen.append(labels.tolist())
    )
    docs = documents(
        spark, [(n % 6, generate_text(n, 9)) for n in range(12)] + [(None, "no id")]
    )
    rows = [
        (0, 0),
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 7),
        (None, 1),
        (99, 1),
    ]
    labels = spark.createDataFrame(rows, "doc_id long, quality int")
    classifier.fit_quality_model(docs, labels)
    classifier.fit_quality_model(docs, labels, max_examples=2)
    assert seen[0] == [0, 1, 1] and len(seen[1]) == 2


def test_training_on_new_labels_reuses_pretrained_word_vectors(spark, monkeypatch):
    corpus = list(make_labelled_corpus(300))
    docs = documents(spark, [row[:2] for row in corpus])
    vectors = fit_word_vectors(docs, rows=4096, dimensions=32)
    monkeypatch.delattr(classifier, "fit_word_vectors")
    label_rows = [(doc_id, 1 - is_good) for doc_id, _, is_good in corpus[:240]]
    labels = spark.createDataFrame(label_rows, "doc_id long, spoilt int")
    model = classifier.fit_quality_model(docs, labels, "spoilt", vectors=vectors)
    scored = collect_by_id(classifier.score_quality(docs, model))
    assert (
        np.mean([(scored[n].score < 0.5) == is_good for n, _, is_good in corpus[240:]])
        > 0.95
    )


def test_scores_default_to_one_half_without_training_examples(spark):
    empty_df = documents(spark, [])
    model = classifier.fit_quality_model(
        empty_df, empty_df.selectExpr("doc_id", "1 AS quality")
    )
    assert classifier.score_quality(empty_df, model).isEmpty()
    scored = classifier.score_quality(documents(spark, make_edge_case_rows()), model)
    assert {round(row.score, 9) for row in scored.collect()} == {0.5}
