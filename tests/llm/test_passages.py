import random

import pytest

from plantledger.llm.minhash import BandIndex
from plantledger.llm.passages import remove_repeated_passages
from plantledger.llm.tables import BROADCAST_BYTES_CONF
from tests.llm.corpus import (
    collect_by_id,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    naive_component_labels,
)


def test_lsh_bands_meet_target_recall():
    for similarity, recall in (0.75, 0.995), (0.5, 0.99), (0.9, 0.9999), (1.0, 0.9):
        index = BandIndex.for_recall(similarity, recall)
        assert (
            1 - (1 - similarity**index.rows) ** index.bands >= recall
            and index.size <= 64
        )
    with pytest.raises(ValueError):
        BandIndex.for_recall(0.01, 0.999)


def test_paragraph_deduplication_matches_all_pairs_comparison(spark):
    rng = random.Random(1)

    def make_paragraph():
        original = generate_text(rng.randrange(40), 38)
        return replace_words(
            original, rng.sample(range(38), rng.randint(0, 2)), rng.choice("xyz")
        )

    paragraphs = {
        (n, position): make_paragraph() for n in range(100) for position in range(3)
    }
    canonical_keys = naive_component_labels(paragraphs)

    def make_text(n, should_keep=lambda key: True):
        return "".join(
            f"{paragraphs[n, i]}\n" * should_keep((n, i)) + f"Line {n} {i}\n"
            for i in range(3)
        )

    result_df = remove_repeated_passages(
        documents(spark, [(n, make_text(n)) for n in range(100)])
    )
    expected = {
        n: make_text(n, lambda key: canonical_keys[key] == key) for n in range(100)
    }
    assert {n: row.text for n, row in collect_by_id(result_df).items()} == expected


def test_duplicate_passages_and_edge_case_rows(spark):
    passage = (
        generate_text("passage", 30, "south")
        + "\n"
        + generate_text("more", 21, "south")
    )
    phrase = generate_text("phrase", 49)
    passage_rows = [
        (n, f"{generate_text(n, 80)} {passage} {generate_text(-n, 80)}")
        for n in range(1, 20)
    ]
    clean_rows = [
        (n, f"{generate_text(n, 80)} <{n}> {phrase} <{n}> {generate_text(-n, 80)}")
        for n in range(20, 30)
    ]
    rows = [
        *passage_rows,
        *clean_rows,
        *make_edge_case_rows(),
        (30, generate_text("no id", 60)),
    ]
    result = remove_repeated_passages(documents(spark, rows)).collect()
    assert len(result) == len(rows)
    texts = dict(rows)
    for row in result:
        original = (texts[row.doc_id] or "").encode()
        assert row.n_words == len(original.split())
        if row.doc_id is None or 1 < row.doc_id < 20:
            ((start, end),) = row.spans
            assert row.text.encode() == original[:start] + original[end:]
            assert 51 <= row.n_removed_words == len(original[start:end].split()) <= 60
        else:
            assert (row.text.encode(), row.spans, row.n_removed_words) == (
                original,
                [],
                0,
            )


def test_passage_deduplication_matches_naive_sliding_window(spark, setting):
    setting(BROADCAST_BYTES_CONF, 4000)
    rng, window_size = random.Random(2), 12
    source_words = generate_text("stock", 300).split() + ["again"] * 30

    def make_doc_words(n):
        starts = (rng.randrange(len(source_words)) for _ in range(rng.randrange(6)))
        segments = (
            source_words[start : start + rng.randint(8, 40)] for start in starts
        )
        return [
            word
            for segment in segments
            for word in [*segment, *[f"<{n}>"] * rng.randrange(2)]
        ]

    tokenized_docs = [make_doc_words(n) for n in range(120)]
    seen = set()
    expected = {}
    for n, words in enumerate(tokenized_docs):
        windows = [
            " ".join(words[i : i + window_size]).lower()
            for i in range(len(words) - window_size + 1)
        ]
        removed_positions = {
            i + j
            for i, window in enumerate(windows)
            if window in seen
            for j in range(window_size)
        }
        expected[n] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        seen.update(windows)

    docs_df = documents(
        spark, [(n, " ".join(words)) for n, words in enumerate(tokenized_docs)]
    )
    result_df = remove_repeated_passages(
        docs_df, paragraph_words=1000, passage_words=window_size
    )
    assert {
        n: row.text.split() for n, row in collect_by_id(result_df).items()
    } == expected


def test_rows_sharing_an_id_are_deduplicated_only_against_lower_ids(spark):
    earlier_passage = generate_text("earlier", 200)
    own_passage = generate_text("own", 200)
    rows = [
        (1, f"{generate_text(1, 30)} {earlier_passage}"),
        (3, f"<3> {own_passage} <3>"),
    ]
    rows += [
        (
            2,
            f"<{marker}> {earlier_passage} <{marker}> {own_passage} <{marker}> {own_passage}",
        )
        for marker in "ab"
    ]
    result = remove_repeated_passages(
        documents(spark, rows), paragraph_words=1000
    ).collect()
    expected = [rows[0], (3, "<3> <3>")]
    expected += [
        (2, f"<{marker}> <{marker}> {own_passage} <{marker}> {own_passage}")
        for marker in "ab"
    ]
    assert sorted((row.doc_id, row.text) for row in result) == sorted(expected)


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
