"""Supervised document quality classifier.

Word vectors are learned from the whole corpus without labels and pooled over each full text. A
small feed-forward network, trained on a bounded sample of the labelled documents, maps the pooled
features to a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from plantledger.llm.arrays import chunks
from plantledger.llm.network import FeedForwardNetwork, train_network
from plantledger.llm.random_indexing import WordVectors, fit_word_vectors
from plantledger.llm.tables import broadcast_model, to_utf8_bytes, map_batches
from plantledger.operators.joins import semi_join

MAX_EXAMPLES = 50_000


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the network that scores their pooled features. About 17 MB in size."""

    vectors: WordVectors
    network: FeedForwardNetwork


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    vectors: WordVectors | None = None,
) -> QualityModel:
    """Fit word vectors on all ``docs`` and train a network on those labelled 0 or 1 in ``labels``.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of ``doc_id``.
    Other label values, including nulls, are ignored, as are documents with conflicting labels.
    Examples are deduplicated by ``doc_id``. Unless both classes are present, all texts get the
    same score, which is 0.5 if there are no examples.

    Word vectors do not depend on labels. To retrain on new labels without re-indexing the corpus,
    pass the ``vectors`` of an existing model.
    """
    vectors = vectors or fit_word_vectors(docs)
    typed_labels = labels.select(
        col("doc_id").cast("long"), col(label).cast("int").alias("label")
    )
    mean_labels = (
        typed_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    texts = docs.select(col("doc_id").cast("long"), to_utf8_bytes().alias("text"))
    doc_ids = texts.select("doc_id").distinct()
    valid_labels = semi_join(mean_labels.filter("label IN (0, 1)"), doc_ids, ["doc_id"])
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id")).limit(max_examples)

    pool_fn = partial(_pool_batches, broadcast_model(docs.sparkSession, vectors))
    labelled = texts.join(broadcast(sampled_labels), "doc_id")
    pooled = map_batches(labelled, pool_fn, "doc_id long, label double, pooled binary")
    examples = (
        pooled.groupBy("doc_id", "label").agg(F.min("pooled").alias("pooled")).toArrow()
    )
    examples = examples.sort_by("doc_id")
    features = np.frombuffer(b"".join(examples["pooled"].to_pylist()), np.float32)
    network = train_network(
        features.reshape(-1, vectors.pooled_width), examples["label"].to_numpy()
    )
    return QualityModel(vectors, network)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1 for its full text.

    The score depends only on the text. Null text is scored as empty, and duplicate rows are
    preserved. Scoring a text takes about 35 times its size in memory.
    """
    score_fn = partial(_score_batches, broadcast_model(docs.sparkSession, model))
    texts = docs.select(col("doc_id").cast("long"), to_utf8_bytes().alias("text"))
    return map_batches(texts, score_fn, "doc_id long, score double")


def _pool_batches(
    vectors: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        pooled = [row.tobytes() for row in vectors.value.pooled(chunk["text"])]
        yield chunk.select(["doc_id", "label"]).append_column(
            "pooled", pa.array(pooled)
        )


def _score_batches(
    model: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vectors = model.value.vectors
    network = model.value.network
    for chunk in chunks(batches):
        scores = network.probabilities(vectors.pooled(chunk["text"]))
        yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})
