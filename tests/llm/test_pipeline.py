import os
from pathlib import Path

import pytest

import corpus_pipeline
from plantledger.sources.scratch import materialize, get_checkpoint_dir
from tests.llm.corpus import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="no TOKENIZER_DIR"
)

BENCHMARK_ITEM = generate_text("benchmark item", 25)


@pytest.fixture
def folder(spark, tmp_path):
    items = spark.createDataFrame(
        [(1, BENCHMARK_ITEM), (None, None)], "item_id long, text string"
    )
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, folder):
    texts = {n: f"{generate_text(n, 80)}\nPage {n} of this site" for n in range(12)}
    texts |= {
        20: replace_words(generate_text(5, 80), [40]),
        21: f"{generate_text(21, 40)} {replace_words(BENCHMARK_ITEM, [7, 15])}",
    }
    texts |= dict.fromkeys(range(30, 45), generate_text("copied often", 50))
    rows = [
        *[(n, text, "north") for n, text in texts.items()],
        (50, "Чужие буквы"),
        *make_edge_case_rows(),
    ]
    docs, outputs = documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
        outputs[name] = docs.collect()

    def doc_ids(name):
        return sorted(-1 if row.doc_id is None else row.doc_id for row in outputs[name])

    clean_ids = [-1, *range(12), 30, 9003, 9004]
    assert doc_ids("language_id") == sorted([*clean_ids, 20, 21, 9003, *range(31, 45)])
    assert doc_ids("line_dedup") == sorted([*clean_ids, 20, 21, 9003])
    assert doc_ids("near_dedup") == sorted([*clean_ids, 21])
    assert (
        doc_ids("decontamination")
        == sorted(set(doc_ids("best_fit_packing")))
        == clean_ids
    )
    assert [row.doc_id for row in outputs["decontamination"] if "Page" in row.text] == [
        0
    ]
    assert all(
        (r.n_chars, r.kept) == (len(r.text), "kept") for r in outputs["decontamination"]
    )


def test_retains_only_latest_stage_checkpoint(spark, folder, monkeypatch):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    checkpoint_counts = []
    existing = set(checkpoint_dir.iterdir())

    def duplicate_rows(spark, docs, sf_dir):
        checkpoint_counts.append(len(set(checkpoint_dir.iterdir()) - existing))
        return materialize(docs).union(docs)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("doubling", duplicate_rows)] * 4)
    documents(spark, [(1, "text")]).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 16
    assert [*checkpoint_counts, len(set(checkpoint_dir.iterdir()) - existing)] == [
        0,
        1,
        1,
        1,
        1,
    ]


def test_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert packed.isEmpty() and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        packed.columns
    )
