import random

import duckdb
import numpy as np
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    lit,
    sequence,
    spark_partition_id,
    transform,
)

from plantledger.llm import queries
from plantledger.llm import similar_texts
from plantledger.llm.linking import SimilarityLinker
from plantledger.llm.minhash import SYMBOL_DTYPE, MultiIndex
from plantledger.llm.near_duplicates import (
    NEAR_DUPLICATE_CLASSES_SQL,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from plantledger.llm.tables import BROADCAST_BYTES_CONF
from tests.llm.corpus import (
    collect_by_id,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    shingle_set,
    naive_component_labels,
)
from tests.support import assert_same_rows


def test_sample_matches_all_pairs_comparison(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(NEAR_DUPLICATE_CLASSES_SQL).fetchall()
    assert_same_rows(queries.near_dedup(spark, sample).collect(), expected)


def test_signatures_within_hamming_radius_always_share_a_key(spark):
    index = MultiIndex()
    rng = np.random.default_rng(1)
    rows = []
    for distance in [index.radius] * 50 + [index.radius + 1]:
        signature = rng.integers(1 << 16, size=index.size).astype(SYMBOL_DTYPE)
        worst_case_positions = [
            5 * chunk + offset
            for chunk in range(index.chunks)
            for offset in rng.permutation(5)[:2]
        ]
        perturbed = signature.copy()
        perturbed[rng.permutation(worst_case_positions)[:distance]] ^= 1
        rows.append((signature.tobytes(), perturbed.tobytes()))
    key_indices = sequence(lit(0), lit(index.key_count - 1))
    keys = [transform(key_indices, lambda i: index.key(col(side), i)) for side in "ab"]
    overlap_df = spark.createDataFrame(rows, "a binary, b binary").select(
        arrays_overlap(*keys)
    )
    assert [row[0] for row in overlap_df.collect()] == [True] * 50 + [False]


def test_index_key_partitions_have_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "TASK_KEYS", 12_000)
    items_df = spark.range(1000, numPartitions=1).selectExpr(
        "id AS item", "unhex(repeat(md5(string(id)), 15)) AS signature"
    )
    keys_df = similar_texts._build_index_keys(
        items_df, 1000, SimilarityLinker(MultiIndex())
    )
    partition_sizes = [
        size for _, size in keys_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 1000 * MultiIndex().key_count
        and max(partition_sizes) < 15_000
    )


def test_dense_clusters_chains_and_threshold_boundary_in_split_buckets(
    spark, setting, monkeypatch
):
    setting(BROADCAST_BYTES_CONF, 0)
    monkeypatch.setattr("plantledger.llm.similar_texts.MAX_TASK_LINKS", 150)
    rng = random.Random(1)
    base_text = generate_text(1, 100)
    chain_words = generate_text(2, 400).split()
    boundary_words = generate_text(3, 44).split()
    texts = [
        *[
            replace_words(base_text, rng.sample(range(100), rng.randint(1, 5)), f"m{n}")
            for n in range(150)
        ],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)],
        *[
            f"{generate_text('boilerplate', 50)} {generate_text(n, n % 25)}"
            for n in range(60)
        ],
        *[
            " ".join(boundary_words),
            " ".join(boundary_words[:34]).upper(),
            " ".join(boundary_words[11:]),
        ],
        *["Two  words", "two\nWORDS", "É", "é", *[generate_text("copy", 30)] * 40],
    ]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)),
        SimilarityLinker(MultiIndex(), strip_bytes=3000),
    )
    expected = naive_component_labels(dict(enumerate(texts)))
    assert sorted(map(tuple, clusters_df.collect())) == [
        (n, len(shingle_set(text)), expected[n], expected[n] == n)
        for n, text in enumerate(texts)
    ]


def test_templated_pages_below_threshold_are_not_paired(spark, monkeypatch):
    def spy_links(tiled_df, linker):
        row_counts.append(tiled_df.count())
        return original_links(tiled_df, linker)

    original_links = similar_texts._links
    row_counts = []
    monkeypatch.setattr(similar_texts, "_links", spy_links)
    pages_df = documents(
        spark,
        [
            (n, f"{generate_text('template', 84)} {generate_text(n, 20)}")
            for n in range(300)
        ],
    )
    clusters_df = cluster_near_duplicates(
        pages_df, SimilarityLinker(MultiIndex(), strip_bytes=3000)
    )
    assert all(row.kept for row in clusters_df.collect()) and row_counts[1:] == [0]


def test_edge_case_rows(spark):
    long_near_duplicate = (1, replace_words(make_edge_case_rows()[-1][1], [5]))
    docs_df = documents(
        spark,
        [*make_edge_case_rows(), long_near_duplicate, (2, generate_text("no id", 60))],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        row.doc_id for row in deduplicated_df.filter("kept = 'kept'").collect()
    ) == [1, 2, 9000, 9001, 9002, 9003]


def test_empty_table(spark):
    assert not collect_by_id(cluster_near_duplicates(documents(spark, [])))
