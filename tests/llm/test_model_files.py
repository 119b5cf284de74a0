import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from plantledger.llm.model_files import load_model, save_model
from plantledger.llm.network import train_network
from plantledger.llm.quality_classifier import QualityModel, score_quality
from plantledger.llm.random_indexing import DIMENSIONS, ROWS, WordVectors
from plantledger.llm.whitening import Whitening, fit_whitening, whiten
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import collect_sorted_rows


def embeddings(spark, seed, count):
    vectors = np.random.default_rng(seed).standard_normal((count, 3)) * [1, 2, 3] + 1e9
    column = pa.array([*vectors.tolist(), None], pa.list_(pa.float64()))
    return spark.createDataFrame(pa.table({"embedding": column})).coalesce(1)


@pytest.mark.parametrize("count", [50, 0])
def test_loaded_whitening_model_matches_fitted_model_on_new_data(spark, target, count):
    fitted = fit_whitening(embeddings(spark, 1, count))
    new_df = embeddings(spark, 2, 20)
    save_model(spark, fitted, target)
    loaded = load_model(spark, Whitening, target)
    assert (loaded.count, loaded.identity_error) == (count, fitted.identity_error)
    assert np.array_equal(loaded.explained, fitted.explained)
    assert collect_sorted_rows(whiten(new_df, loaded)) == collect_sorted_rows(
        whiten(new_df, fitted)
    )


@pytest.mark.parametrize("labels", [[0, 1] * 10, [1] * 20])
def test_loaded_classifier_gives_same_scores(spark, target, labels):
    vectors = WordVectors(
        np.random.default_rng(0).standard_normal((ROWS, DIMENSIONS), np.float32)
    )
    pooled = vectors.pooled(
        pa.array([generate_text(n, 5 + n % 2 * 50).encode() for n in range(20)])
    )
    fitted = QualityModel(vectors, train_network(pooled, np.array(labels)))
    save_model(spark, fitted, target)
    docs_df = documents(spark, make_edge_case_rows())
    loaded = load_model(spark, QualityModel, target)
    assert collect_sorted_rows(score_quality(docs_df, loaded)) == collect_sorted_rows(
        score_quality(docs_df, fitted)
    )


def test_saved_model_cannot_be_overwritten_or_loaded_as_wrong_type(spark, target):
    model = WordVectors(np.ones((2, 2)))
    save_model(spark, model, target)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save_model(spark, model, target)
    with pytest.raises(ValueError, match="lacks Whitening.count"):
        load_model(spark, Whitening, target)
