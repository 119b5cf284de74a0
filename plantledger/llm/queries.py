"""Queries that run each corpus operator with production settings on a full source table.

The source directory holds the tables ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and
``embeddings`` (vec_id, embedding). See each operator for how it handles nulls, duplicates and
other edge cases.
"""

from __future__ import annotations

import math
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bool_or,
    col,
    concat_ws,
    crc32,
    floor,
    forall,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zeroifnull,
    zip_with,
)

from plantledger.llm.decontamination import find_contamination
from plantledger.llm.filter_audit import (
    TEXT_FILTERS,
    audit_filters,
    evaluate_text_filters,
)
from plantledger.llm.language import fit_language_model, identify_languages
from plantledger.llm.line_templates import drop_template_lines
from plantledger.llm.main_text import extract_main_text, fit_block_classifier
from plantledger.llm.near_duplicates import cluster_near_duplicates
from plantledger.llm.packing import pack_pieces
from plantledger.llm.passages import remove_repeated_passages
from plantledger.llm.quality import evaluate_quality
from plantledger.llm.quality_classifier import fit_quality_model, score_quality
from plantledger.llm.repeated_bytes import remove_repeated_bytes
from plantledger.llm.secret_scan import (
    SECRET_PATTERNS,
    RANDOM_KIND,
    build_corpus_samples,
    fit_randomness_model,
    scan_secrets,
)
from plantledger.llm.tables import read_table
from plantledger.llm.tokens import tokenize_into_pieces
from plantledger.llm.whitening import fit_whitening, whiten
from plantledger.operators.joins import lookup

TOKENIZER_FILE = "word_bpe_49k.json"

_QUANTIZATION_STEPS = 64


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).read_text(
        "utf-8"
    )


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = read_table(spark, source, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def line_dedup(spark: SparkSession, source: str, min_docs: int = 10) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return drop_template_lines(docs, min_docs, count_as="n_dropped_lines")


def html_extraction(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's main text and add its length in characters."""
    pages = read_table(spark, source, "pages").select("page_id", "url", "html")
    texts = extract_main_text(pages, fit_block_classifier(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def best_fit_packing(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack document pieces into 2048-token sequences, returning their positions and checksums."""
    pieces = tokenize_into_pieces(
        read_table(spark, source, "documents"), read_tokenizer(tokenizer)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def suffix_array_dedup(
    spark: SparkSession, source: str, length: int = 200
) -> DataFrame:
    """Remove repeated byte strings, returning per-document counts and a digest of the remainder."""
    return remove_repeated_bytes(read_table(spark, source, "documents"), length).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove paragraphs and passages that already appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, source, "documents"))


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's main text metrics and whether it passes the weighted quality rules."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = evaluate_quality(read_table(spark, source, "documents"))
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def decontamination(spark: SparkSession, source: str) -> DataFrame:
    """For every document, whether it holds benchmark items, and where."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def secret_scan(
    spark: SparkSession, source: str, samples: str | None = None
) -> DataFrame:
    """List each document's secrets as ``kind:start:end`` and summarise the known-pattern matches.

    ``samples`` is the path to a Parquet training table with ``token`` and ``is_random`` columns.
    If omitted, training samples are generated from the corpus.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda s: s.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, source, "documents")
    training_samples = (
        spark.read.parquet(samples) if samples else build_corpus_samples(docs)
    )
    return scan_secrets(docs, fit_randomness_model(training_samples)).select(
        "doc_id",
        *[count_spans(pattern.kind) for pattern in SECRET_PATTERNS],
        sha2(
            format_spans(F.filter("spans", lambda s: s.kind != RANDOM_KIND)), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one kept per cluster."""
    return cluster_near_duplicates(read_table(spark, source, "documents"))


def embedding_whitening(
    spark: SparkSession, source: str, components: int = 32
) -> DataFrame:
    """Floor valid embeddings to multiples of 1/64 and whiten them, returning one row per component.

    Each row includes the vector count ``n``, the component's explained variance ratio, and the
    error of the whitened covariance relative to the identity. ``deviation`` is n squared times the
    vector's squared distance from the mean in quantization steps. It is an integer, or null on
    64-bit overflow. All outputs are mean-centred, so they do not depend on the quantization zero
    point.
    """
    quantized = transform(
        "embedding", lambda c: floor(c.cast("double") * _QUANTIZATION_STEPS)
    )
    is_finite = forall("embedding", lambda c: F.abs(c) < math.inf)
    vectors = read_table(spark, source, "embeddings").filter(is_finite)
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    model = fit_whitening(vectors, components)

    def compute_squared_diff(value: Column, total: Column) -> Column:
        diff = try_subtract(try_multiply(zeroifnull(value), lit(model.count)), total)
        return try_multiply(diff, diff)

    dimension_sums = (
        vectors.select(posexplode("embedding"))
        .groupBy("pos")
        .agg(try_sum("col"))
        .collect()
    )
    totals = lit([total for _, total in sorted(dimension_sums)]).cast("array<long>")
    squared_diffs = zip_with("embedding", totals, compute_squared_diff)
    deviation = aggregate(
        squared_diffs, lit(0).cast("long"), lambda acc, x: try_add(acc, x)
    )
    whitened = whiten(vectors.withColumn("deviation", deviation), model)
    return whitened.select(
        "*", posexplode("embedding").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        lit(model.explained.tolist())
        .cast("array<double>")[col("place")]
        .alias("explained"),
        lit(model.identity_error).alias("identity_error"),
    )


def filter_interaction_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report per-source removals and labelled documents lost for each order of five text filters."""
    failures = evaluate_text_filters(read_table(spark, source, "documents"))
    label_aggs = [bool_or(col(name) == 1).alias(name) for name in ("quality", "toxic")]
    labels = read_table(spark, source, "labels").groupBy("doc_id").agg(*label_aggs)
    loss_conditions = {"good_lost": col("quality"), "toxic_lost": col("toxic")}
    return audit_filters(
        lookup(failures, labels, ["doc_id"]), TEXT_FILTERS, loss_conditions
    )


def quality_classifier(
    spark: SparkSession, source: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality with a model trained without the 20% holdout set's labels."""
    docs, labels = (read_table(spark, source, name) for name in ("documents", "labels"))
    return score_quality(
        docs, fit_quality_model(docs, labels.filter(~_is_held_out()))
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
