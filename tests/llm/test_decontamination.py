import random
import re
from itertools import combinations

import pytest

from plantledger.llm.decontamination import (
    SEED_MASKS,
    OVERLAP_WORDS,
    allowed_substitutions,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)


def benchmark(spark, items):
    return spark.createDataFrame(
        [(*item, 0) for item in items], "item_id long, text string, start int"
    )


def naive_overlap(text, item):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", side.lower()) for side in (text, item)
    )
    window = min(len(item_words), OVERLAP_WORDS)
    padded = [None] * 3 + doc_words + [None] * 3
    return bool(item_words) and any(
        sum(a != b for a, b in zip(padded[i : i + window], item_words[j:]))
        <= allowed_substitutions(window)
        for i in range(len(padded) - window + 1)
        for j in range(len(item_words) - window + 1)
    )


@pytest.mark.parametrize("window", range(7, OVERLAP_WORDS + 1))
def test_seed_masks_tolerate_all_allowed_substitutions(window):
    shifted_masks = [
        int(mask, 2) << shift
        for mask in SEED_MASKS
        for shift in range(window - len(mask) + 1)
    ]
    for positions in combinations(range(window), allowed_substitutions(window)):
        assert any(
            not mask & sum(1 << position for position in positions)
            for mask in shifted_masks
        )


def test_matches_brute_force_alignment(spark):
    rng = random.Random(1)
    sizes = [7, 8, 9, 12, 15, 20, 30, 6]
    items = [generate_text(("item", n), size, "south") for n, size in enumerate(sizes)]

    def make_text(n):
        item = rng.choice(items)
        positions = rng.sample(range(len(item.split())), rng.randint(0, 6))
        quoted = replace_words(item, positions).split()[n % 3 :]
        return " ".join([generate_text(n, n % 70), *quoted, generate_text(-n, n % 7)])

    texts = [make_text(n) for n in range(200)]
    docs_df = documents(spark, enumerate(texts))
    result_df = find_contamination(docs_df, benchmark(spark, enumerate(items)))
    expected = [
        [i for i, item in enumerate(items) if naive_overlap(text, item)]
        for text in texts
    ]
    assert [
        [o.item_id for o in row.overlaps] for row in sorted(result_df.collect())
    ] == expected
    assert 30 < sum(map(bool, expected)) < 170


def test_overlap_offsets_and_edge_case_rows(spark):
    item = generate_text("item", 20)
    repetitive_text = "la " * 30
    quoted = item.upper().replace(" ", ",\n", 3)
    items_df = benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (2, None),
            (3, ""),
            (None, generate_text("twice", 30)),
            (4, repetitive_text),
        ],
    )
    docs_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            (1, f"😀 é «{quoted}» and {item}"),
            (2, repetitive_text * 1000),
        ],
    )
    rows_by_id = collect_by_id(find_contamination(docs_df, items_df))
    assert {n for n, row in rows_by_id.items() if row.contaminated} == {1, 2, 9003}
    assert [tuple(overlap) for overlap in rows_by_id[1].overlaps] == [
        (1, 5, 5 + len(quoted), 20, 20)
    ]
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert set(collect_by_id(clean_df)) == {None, 9000, 9001, 9002, 9004}


def test_short_unsegmented_and_long_items(spark, caplog):
    question = "Which river runs through the old town?"
    long_item = generate_text("long item", 300, "south")
    chinese_question = "小明有5个苹果，又买了3个，现在一共有多少个苹果？"
    items_df = benchmark(
        spark, enumerate([question, chinese_question, "Seven eighths", long_item])
    )
    texts = [
        f"{generate_text(0, 62)} {question} {generate_text(1, 9)}",
        f"今天的作业是{chinese_question.replace('5', '6')}请回答",
        "It is seven eighths full.",
        f"{generate_text(3, 40)} {replace_words(long_item, [100, 200])}",
        f"{question.replace('old', 'new')} Seven ninths. 今天的作业是",
    ]
    docs_df = documents(spark, enumerate(texts))
    rows = sorted(find_contamination(docs_df, items_df).collect())
    matches = [
        [(o.item_id, o.matched_words, o.item_words) for o in row.overlaps]
        for row in rows
    ]
    assert matches == [[(0, 7, 7)], [(1, 21, 22)], [(2, 2, 2)], [(3, 298, 300)], []]
    assert set(
        collect_by_id(drop_contaminated(docs_df, items_df, min_item_words=3))
    ) == {2, 4}
    assert "1 benchmark items have too few words" in caplog.text


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, generate_text(1, 20))])
    ).isEmpty()
    docs_df = documents(spark, [(1, generate_text(1, 20))])
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == 1
