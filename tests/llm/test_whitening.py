import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plantledger.llm.jacobi_davidson import (
    largest_eigenpairs,
    minres,
    residual_tolerance,
)
from plantledger.llm.queries import embedding_whitening
from plantledger.llm.whitening import fit_whitening, whiten


def make_symmetric_matrix(eigenvalues, seed=0):
    basis = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2)
    )[0]
    return basis * eigenvalues @ basis.T


def embeddings(vectors, element_type=pa.float32()):
    ids = pa.array(range(len(vectors)), pa.int64())
    return pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(element_type))}
    )


@pytest.mark.parametrize(
    ("values", "count"),
    [
        (np.linspace(60, 61, 64), 32),
        (np.linspace(1, 2, 400), 16),
        (1 / np.arange(1, 301), 32),
        (np.repeat([5.0, 3.0, 1.0], [6, 6, 188]), 8),
        (np.append([9.0, 4.0, 1.0], np.zeros(97)), 8),
        (np.linspace(0, 1, 150), 1),
        (np.zeros(40), 4),
    ],
)
def test_eigenpairs_match_dense_solver(values, count):
    matrix = make_symmetric_matrix(values)
    block_sizes = []

    def matmul(block):
        block_sizes.append(block.shape[1])
        return matrix @ block

    eigenvalues, vectors = largest_eigenpairs(matmul, len(values), count)
    tolerance = 4 * residual_tolerance(len(values)) * values.max()
    assert np.abs(eigenvalues - np.sort(values)[::-1][:count]).max() <= tolerance
    assert (
        np.linalg.norm(matrix @ vectors - vectors * eigenvalues, axis=0).max()
        <= tolerance
    )
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-13
    assert max(block_sizes) <= count


@pytest.mark.parametrize(
    ("values", "most_passes"),
    [(1 / np.arange(1, 769), 40), (np.linspace(2, 1, 768), 80)],
)
def test_high_dimensional_embeddings_converge_in_few_passes(values, most_passes):
    passes = []

    def matmul(block):
        passes.append(block.shape[1])
        return values[:, None] * block

    eigenvalues, vectors = largest_eigenpairs(matmul, len(values), 32)
    residuals = np.linalg.norm(
        values[:, None] * vectors - vectors * eigenvalues, axis=0
    )
    assert np.allclose(eigenvalues, values[:32], rtol=1e-12, atol=0)
    assert residuals.max() <= 4 * residual_tolerance(len(values)) * values[0]
    assert len(passes) <= most_passes


def test_minres_solves_an_indefinite_system_for_each_column():
    matrix = make_symmetric_matrix(np.array([-3.0, -1.0, 0.5, 2.0, 4.0, 7.0]))
    rhs = np.column_stack([np.arange(6.0), np.ones(6), np.zeros(6)])
    solutions = [minres(matrix.__matmul__, rhs, steps) for steps in range(1, 7)]
    residuals = [np.linalg.norm(matrix @ solution - rhs) for solution in solutions]
    assert residuals == sorted(residuals, reverse=True) and residuals[-1] < 1e-10


def test_query_matches_dense_reference(spark, tmp_path):
    rng = np.random.default_rng(1)
    valid = (rng.standard_normal((300, 40)) * np.linspace(0.2, 2, 40)).astype(
        np.float32
    )
    valid[200:] = valid[0]
    invalid = [
        None,
        *[[bad, *valid[1, 1:]] for bad in (None, math.nan, math.inf, -math.inf)],
    ]
    pq.write_table(
        embeddings([*valid.tolist(), *invalid]), tmp_path / "embeddings.parquet"
    )
    result = embedding_whitening(spark, str(tmp_path))
    assert dict(result.dtypes)["component"] == "int"
    actual = result.toPandas().sort_values(["vec_id", "component"])

    quantized = np.floor(valid.astype(float) * 64).astype(np.int64) + 1_000_000
    deviations = len(quantized) * quantized - quantized.sum(axis=0)
    centred = deviations / len(quantized)
    variances, axes = (
        a[..., ::-1] for a in np.linalg.eigh(centred.T @ centred / len(quantized))
    )
    expected = centred @ axes[:, :32] / np.sqrt(variances[:32])
    whitened = actual["whitened"].to_numpy().reshape(300, 32)
    assert np.abs(whitened * np.sign(whitened[0] * expected[0]) - expected).max() < 1e-9
    assert actual["component"].tolist() == [*range(1, 33)] * 300 and set(
        actual["n"]
    ) == {300}
    assert (
        actual["deviation"].tolist()
        == np.repeat((deviations * deviations).sum(axis=1), 32).tolist()
    )
    assert np.allclose(
        actual["explained"][:32], variances[:32] / variances.sum(), rtol=1e-12
    )
    assert (
        actual["identity_error"].nunique() == 1
        and actual["identity_error"].max() < 1e-12
    )


def test_preserves_precision_with_large_mean_and_keeps_other_columns(spark):
    vectors = np.random.default_rng(2).standard_normal((200, 4)) * [1, 2, 3, 4] + 1e12
    table = embeddings(vectors.tolist(), pa.float64())
    for name in ("vector", "rows", "width", "row", "value"):
        table = table.append_column(name, pa.array([name, None] * 100))
    df = spark.createDataFrame(table).repartition(3)
    result = whiten(df, fit_whitening(df, 2)).toArrow().sort_by("vec_id")
    assert result.drop("embedding") == table.drop("embedding")
    whitened = np.array(result["embedding"].to_pylist())
    assert np.abs(whitened.mean(axis=0)).max() < 1e-12
    assert np.abs(whitened.T @ whitened / 200 - np.eye(2)).max() < 1e-12


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None, [math.nan], []], []),
        ([[0.1, 0.7]] * 3, []),
        ([[1.0, 0.0, 0.0], [-1.0]], [(0, 1, 128**2, 1.0), (1, 1, 128**2, -1.0)]),
        ([[1e12], [-1e12]], [(0, 1, None, 1.0), (1, 1, None, -1.0)]),
    ],
)
def test_edge_cases_return_only_nonzero_variance_components(
    spark, tmp_path, vectors, expected
):
    pq.write_table(embeddings(vectors), tmp_path / "embeddings.parquet")
    result = embedding_whitening(spark, str(tmp_path))
    rows = result.selectExpr(
        "vec_id", "component", "deviation", "round(whitened, 9)"
    ).collect()
    assert sorted(map(tuple, rows)) == expected
