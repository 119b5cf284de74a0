"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

The covariance matrix is never formed. The eigensolver only needs its product with a few vectors,
and each product takes one pass in which every task multiplies its own centred rows and Spark sums
the results. The driver holds a few dozen vectors per component, regardless of the row count.

A vector is *valid* unless it is null or has a null or non-finite entry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from plantledger.llm.arrays import to_list_array, list_sums, lengths_to_offsets
from plantledger.llm.jacobi_davidson import largest_eigenpairs, residual_tolerance
from plantledger.llm.tables import map_batches
from plantledger.sources.scratch import materialize, scratch_scope

_BLOCKS_SCHEMA = "rows long, width int, entries binary"

# Target number of entries per block, i.e. the size of the matrix a task processes at a time.
_BLOCK_ENTRIES = 1 << 15


@dataclass(frozen=True)
class Centre:
    """A mean stored as estimate plus correction, to preserve precision for data far from 0."""

    rough: np.ndarray
    rest: np.ndarray

    def subtracted_from(self, matrix: np.ndarray) -> np.ndarray:
        """Centre the rows of a matrix, first zero-padding or truncating them to the mean's width."""
        return _pad_or_truncate(matrix, len(self.rough)) - self.rough - self.rest


@dataclass(frozen=True)
class Whitening:
    """The leading principal ``axes`` (columns) of ``count`` vectors, with their ``variances``.

    ``explained`` is each component's explained variance ratio. ``identity_error`` is the largest
    absolute entry of the whitened vectors' measured covariance minus the identity matrix.
    """

    count: int
    centre: Centre
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


@scratch_scope()
def fit_whitening(
    rows: DataFrame, components: int = 32, column: str = "embedding"
) -> Whitening:
    """Compute the principal components of all valid vectors, to double precision.

    Uses the population covariance (divisor n) and does not deduplicate vectors. Shorter vectors
    are zero-padded to the longest. Zero-variance directions cannot be scaled and are dropped, so
    an empty table or identical vectors yield no components. Components of equal variance form an
    arbitrary orthonormal basis of their subspace. Each axis is signed so that its
    largest-magnitude entry is positive.
    """
    vectors = rows.select(F.col(column).alias("vector"))
    blocks = materialize(map_batches(vectors, _to_dense_blocks, _BLOCKS_SCHEMA))
    count, width = (n or 0 for n in blocks.agg(F.sum("rows"), F.max("width")).first())
    if not width or components < 1:
        empty = np.empty(0)
        return Whitening(
            count, Centre(empty, empty), np.empty((0, 0)), empty, empty, 0.0
        )

    def compute_mean(
        of: Callable[[np.ndarray], np.ndarray], centre: Centre
    ) -> np.ndarray:
        return (
            _sum_over_blocks(blocks, lambda matrix: of(centre.subtracted_from(matrix)))
            / count
        )

    origin = Centre(np.zeros(width), np.zeros(width))
    initial_centre = Centre(
        compute_mean(lambda x: x.sum(axis=0, keepdims=True), origin)[0], origin.rest
    )
    correction, mean_squares = compute_mean(
        lambda x: np.stack([x.sum(axis=0), (x * x).sum(axis=0)]), initial_centre
    )
    centre = Centre(initial_centre.rough, correction)
    total_variance = np.sum(mean_squares - correction * correction)

    variances, axes = largest_eigenpairs(
        lambda basis: compute_mean(lambda x: x.T @ (x @ basis), centre),
        width,
        min(components, width),
    )
    has_variance = variances > residual_tolerance(width) * max(
        variances[0], correction @ correction
    )
    variances = variances[has_variance]
    axes = axes[:, has_variance]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))])

    scaled_axes = axes / np.sqrt(variances)
    whitened_cov = compute_mean(
        lambda x: (x @ scaled_axes).T @ (x @ scaled_axes), centre
    )
    identity_error = float(np.abs(whitened_cov - np.eye(len(variances))).max(initial=0))
    return Whitening(
        count, centre, axes, variances, variances / total_variance, identity_error
    )


def whiten(rows: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Replace ``column`` with the whitened vector, dropping rows whose vector is invalid.

    All other columns pass through unchanged, whatever their names, and duplicate rows are kept.
    """
    fields = [
        StructField(column, ArrayType(DoubleType())) if field.name == column else field
        for field in rows.schema.toNullable()
    ]
    whiten_fn = partial(
        _whiten_batches, column, model.centre, model.axes / np.sqrt(model.variances)
    )
    return map_batches(rows, whiten_fn, StructType(fields))


def _sum_over_blocks(
    blocks: DataFrame, of: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the matrices ``of(block)`` over all blocks. Each task shuffles only one partial sum."""
    partial_sums = map_batches(
        blocks, partial(_sum_partition, of), "row long, col long, value double"
    )
    sums = (
        partial_sums.groupBy("row", "col").agg(F.sum("value").alias("value")).toArrow()
    )
    row, col, value = (sums[name].to_numpy() for name in sums.column_names)
    total = np.zeros((row.max(initial=-1) + 1, col.max(initial=-1) + 1))
    total[row, col] = value
    return total


def _sum_partition(
    of: Callable[[np.ndarray], np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for num_rows, width, entries in zip(*batch.to_pydict().values(), strict=True):
            dtype = np.float32 if len(entries) == 4 * num_rows * width else np.float64
            block_result = of(np.frombuffer(entries, dtype).reshape(num_rows, width))
            total = block_result if total is None else total + block_result
    if total is not None:
        row, col = np.indices(total.shape).reshape(2, total.size)
        yield pa.record_batch({"row": row, "col": col, "value": total.ravel()})


def _to_dense_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack valid vectors into dense matrices, so later passes have no per-row overhead."""
    for batch in batches:
        matrix = _as_matrix(_filter_valid_vectors(batch, "vector")["vector"])
        with np.errstate(over="ignore"):
            matrix_f32 = matrix.astype(np.float32)
        matrix, width = (
            matrix_f32 if np.array_equal(matrix_f32, matrix) else matrix
        ), matrix.shape[1]
        block_rows = _BLOCK_ENTRIES // max(width, 1) + 1
        for block in (
            matrix[start : start + block_rows]
            for start in range(0, len(matrix), block_rows)
        ):
            yield pa.record_batch(
                {
                    "rows": [len(block)],
                    "width": pa.array([width], pa.int32()),
                    "entries": [block.tobytes()],
                }
            )


def _whiten_batches(
    column: str,
    centre: Centre,
    scaled_axes: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = _filter_valid_vectors(batch, column)
        whitened = centre.subtracted_from(_as_matrix(batch[column])) @ scaled_axes
        vectors = to_list_array(
            whitened.ravel(), np.arange(len(whitened) + 1) * whitened.shape[1]
        )
        yield batch.set_column(batch.schema.get_field_index(column), column, vectors)


def _filter_valid_vectors(batch: pa.RecordBatch, column: str) -> pa.RecordBatch:
    batch = batch.filter(batch[column].is_valid())
    entries, lengths = _flatten_vectors(batch[column])
    return batch.filter(
        list_sums(~np.isfinite(entries), lengths_to_offsets(lengths)) == 0
    )


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    entries, lengths = _flatten_vectors(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = entries
    return matrix


def _flatten_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened entries, with nulls as NaN, and the length of each vector."""
    entries = vectors.flatten().cast(pa.float64(), safe=False).fill_null(np.nan)
    return entries.to_numpy(), pc.list_value_length(vectors).to_numpy()


def _pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    padding = width - matrix.shape[1]
    return np.pad(matrix, [(0, 0), (0, padding)]) if padding > 0 else matrix[:, :width]
