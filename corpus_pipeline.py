"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SOURCE TARGET
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from plantledger.llm.decontamination import drop_contaminated
from plantledger.llm.language import fit_language_model, filter_identified_languages
from plantledger.llm.line_templates import drop_template_lines
from plantledger.llm.near_duplicates import drop_near_duplicates
from plantledger.llm.packing import pack_pieces
from plantledger.llm.queries import read_tokenizer
from plantledger.llm.tables import read_table
from plantledger.llm.tokens import tokenize_into_pieces
from plantledger.session import get_or_create_session
from plantledger.sources.scratch import scratch_scope


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or match none of the corpus's labelled languages.

    Rows without ``lang`` are excluded from training but still classified. Duplicate rows are kept.
    """
    return filter_identified_languages(docs, fit_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop recurring lines, then drop null or blank texts and update ``n_chars``.

    A recurring line is kept in the first document that contains it, so one copy of a heavily
    duplicated text remains.
    """
    cleaned_df = drop_template_lines(docs, keep_first=True).filter(
        col("text").rlike(r"\S")
    )
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and one copy of any duplicate rows.

    Null and blank texts are never clustered and are kept.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that overlap an item in the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per text piece, with its token ``ids`` and position in a 2048-token sequence.

    A null or empty text yields only the end-of-text token. Use ``packing.assemble_sequences`` to
    concatenate the pieces.
    """
    pieces_df = tokenize_into_pieces(docs, read_tokenizer())
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    A stage's output is deleted once the next is written, so at most two are on disk at a time.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        with scratch_scope() as materialize_result:
            return materialize_result(stage(spark, run_stages(num_stages - 1), sf_dir))

    return run_stages(len(STAGES))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(get_or_create_session("corpus pipeline"), options.source).write.parquet(
        options.target
    )


if __name__ == "__main__":
    main()
