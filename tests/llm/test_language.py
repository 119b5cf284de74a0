import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from plantledger.llm import queries
from plantledger.llm.language import (
    fit_language_model,
    identify_languages,
    filter_identified_languages,
)
from plantledger.llm.tables import read_table
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
)

LABELLED = [
    (n, generate_text(n, 200, lang), lang) for n in range(10) for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, [*LABELLED, *make_edge_case_rows(), (1, None, "east")])
    )


def naive_predictions(training_rows, texts):
    def tokenize(text):
        return re.findall(r"[^\W\d_]+", text.lower())

    def extract_features(word, level):
        ngrams = [f" {word} "[i : i + level] for i in range(len(word) + 3 - level)]
        return [ngram for ngram in ngrams if ngram != " "] if level else [word]

    def score_word(word):
        for level in (0, 4, 3, 2, 1):
            counters = [counts[lang, level] for lang in languages]
            feature_scores = [
                [
                    math.log10(counter[f] / counter.total()) + 7 if counter[f] else 0
                    for counter in counters
                ]
                for f in extract_features(word, level)
                if any(counter[f] for counter in counters)
            ]
            if feature_scores:
                return np.mean(feature_scores, axis=0)
        return np.zeros(len(languages))

    counts = defaultdict(Counter)
    languages = sorted({lang for _, _, lang in training_rows})
    for _, text, lang in training_rows:
        for level in range(5):
            counts[lang, level].update(
                f for word in tokenize(text) for f in extract_features(word, level)
            )
    for text in texts:
        scores = np.array([score_word(word) for word in tokenize(text)])
        best_index = scores.sum(axis=0).argmax()
        probabilities = (
            10 ** scores[:, best_index] / (10**scores).sum(axis=1) * scores.any(axis=1)
        )
        yield languages[best_index], pytest.approx(probabilities.mean(), abs=1e-5)


@pytest.mark.parametrize("broadcast_entries", [150, 10**6])
def test_matches_naive_scorer_over_full_vocabulary(spark, broadcast_entries):
    long_word = "thing" * 80
    training_rows = [
        *LABELLED,
        (
            30,
            f"{generate_text(30, 90)} {generate_text(31, 60, 'south')} {long_word}",
            "mixed",
        ),
    ]
    texts = [
        f"{generate_text(-n, n)} {generate_text(-n, 12 - n, 'south')} ñth xyz"
        for n in range(13)
    ]
    texts.append(long_word)
    model = fit_language_model(
        documents(spark, training_rows), broadcast_entries=broadcast_entries
    )
    assert (model.rare is None) == (broadcast_entries > 150)
    predictions = sorted(
        identify_languages(documents(spark, enumerate(texts)), model).collect()
    )
    assert [row[1:] for row in predictions] == list(
        naive_predictions(training_rows, texts)
    )


def test_similar_languages_do_not_cause_dropped_documents(spark):
    dialects_df = documents(
        spark, [(n, generate_text(n, 300), f"north {n % 5}") for n in range(30)]
    )
    unseen_df = documents(
        spark,
        [(n, generate_text(-n, 50)) for n in range(1, 11)] + [(0, "zzqx qqa xxz")],
    )
    assert set(
        collect_by_id(
            filter_identified_languages(unseen_df, fit_language_model(dialects_df))
        )
    ) == set(range(1, 11))


def test_held_out_documents_are_identified(spark, sample):
    rows = queries.language_id(spark, sample).join(
        read_table(spark, sample, "documents"), "doc_id"
    )
    rows = rows.drop("text").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    held_out_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(held_out_correct) >= 0.98 * len(held_out_correct) > 0


def test_unseen_words_back_off_to_shorter_ngrams(spark, model):
    texts = ["ciónciónmenteadoque", "THSTBLEINGWHED", "ñ", "Чужие буквы", "12 + 34!"]
    predictions = collect_by_id(
        identify_languages(documents(spark, enumerate(texts)), model)
    )
    assert [predictions[n].lang_pred for n in range(5)] == [
        "south",
        "north",
        "south",
        "north",
        "und",
    ]
    assert min(predictions[n].score for n in range(3)) > 0.9
    assert predictions[3].score == predictions[4].score == 0


def test_prediction_uses_full_text(spark, model):
    text = generate_text(1, 3000, "north") + " " + generate_text(2, 7000, "south")
    (row,) = identify_languages(documents(spark, [(1, text, "north")]), model).collect()
    assert (row.lang_pred, row.score) == ("south", pytest.approx(0.7, abs=0.01))


def test_edge_case_rows(spark, model):
    docs_df = documents(spark, [*make_edge_case_rows(), (1, "Чужие буквы")])
    predictions = collect_by_id(identify_languages(docs_df, model))
    assert model.scorer.languages == ["north", "south"]
    assert {
        doc_id for doc_id, row in predictions.items() if row.lang_pred == "und"
    } == {9000, 9001, 9002}
    filtered_df = filter_identified_languages(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(
        row.doc_id or 0 for row in filtered_df.filter("score = 'score'").collect()
    ) == [0, 9003, 9003, 9004]


def test_ties_break_alphabetically_and_broadcast_size_is_bounded(spark):
    docs_df = documents(
        spark, [(1, generate_text(1, 500), "b"), (2, generate_text(1, 500), "a")]
    )
    small_model = fit_language_model(docs_df, broadcast_entries=200)
    assert 0 < len(small_model.scorer.frequent.gains) <= 200
    assert {
        row.lang_pred for row in identify_languages(docs_df, small_model).collect()
    } == {"a"}


def test_model_fitted_on_empty_table_predicts_undetermined(spark):
    empty_model = fit_language_model(documents(spark, []))
    docs_df = documents(spark, [(1, "words"), (2, None)]).withColumn("lang", lit(None))
    assert identify_languages(documents(spark, []), empty_model).isEmpty()
    assert {
        row.lang_pred for row in identify_languages(docs_df, empty_model).collect()
    } == {"und"}
    assert list(collect_by_id(filter_identified_languages(docs_df, empty_model))) == [1]
