"""PCA whitening of embeddings without materializing the covariance matrix.

Multiplying by the covariance takes one pass over the stored vectors: each task centres its rows X and computes
X^T (XB) for a narrow block B, and the results are summed by tree aggregation. Data transfer grows with the dimension,
never with its square or with the row count. The solver in `eigenpairs` determines which products to compute.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    col,
    desc,
    expr,
    greatest,
    lit,
    size,
    when,
)

from chartlake.llm.corpus import pack_rows, unpack_rows, limit_arrow_batch_size
from chartlake.llm.eigenpairs import JacobiDavidsonConfig
from chartlake.session import as_scratch_table

# Target number of vector elements read per task, and maximum partial sums combined by a task or the driver.
_ENTRIES_PER_TASK = 2**24
FAN_IN = 32

# Maps a batch of vectors (one per matrix row) to its contribution to a sum.
BatchAggregator = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Centring:
    """Subtracts the mean in two steps to avoid losing precision on data far from zero.

    `origin` is one of the input vectors. The result is in units of `2 ** exponent`, so squaring cannot overflow.
    """

    origin: np.ndarray
    exponent: int = 0
    offset: np.ndarray | float = 0.0

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return (
            np.ldexp(vectors, -self.exponent)
            - np.ldexp(self.origin, -self.exponent)
            - self.offset
        )


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform, with components in descending order of variance.

    Attributes:
        count: number of training vectors, also the divisor of every covariance.
        axes: unit eigenvectors as columns, each with its largest-magnitude entry positive.
        variances, total_variance: the eigenvalues and the trace of the covariance, in the units of `centring`.
        identity_error: maximum measured element-wise difference between the whitened covariance and the identity.
    """

    count: int
    centring: Centring
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0

    @property
    def dimension(self) -> int:
        return len(self.axes)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return self.centring(vectors) @ self.axes / np.sqrt(self.variances)


def fit_whitening(
    embeddings: DataFrame,
    num_components: int = 16,
    *,
    distinct: bool = True,
    solver: JacobiDavidsonConfig = JacobiDavidsonConfig(),
) -> Whitening:
    """Fit up to `num_components` principal components to all vectors in the `embedding` column, to double precision.

    Vectors are deduplicated unless `distinct` is false. Vectors that are null or empty, contain a null or non-finite
    element, or differ from the most common length (the larger on a tie) are excluded. Zero-variance directions are
    dropped, so empty input or a single vector yields no components. For repeated eigenvalues, an arbitrary
    orthonormal basis of the eigenspace is used. Other columns are ignored.
    """
    limit_arrow_batch_size(embeddings.sparkSession)
    vectors = embeddings.select(_finite_vector().alias("vector")).filter(
        "size(vector) > 0"
    )
    vectors = as_scratch_table(vectors.distinct() if distinct else vectors)
    dimension_stats = vectors.groupBy(size("vector").alias("dimension")).agg(
        F.count("*").alias("vectors"),
        F.min("vector").alias("origin"),
        F.max(greatest(array_max("vector"), -array_min("vector"))).alias("largest"),
    )
    most_common = dimension_stats.orderBy(desc("vectors"), desc("dimension")).first()
    if most_common is None:
        return Whitening(0, Centring(np.empty(0)), np.empty((0, 0)), np.empty(0))
    dimension, count, origin, max_abs = most_common
    num_tasks = max(
        ceil(count * dimension / _ENTRIES_PER_TASK),
        embeddings.sparkSession.sparkContext.defaultParallelism,
    )
    vectors = vectors.filter(size("vector") == dimension).coalesce(num_tasks)

    def compute_mean(summand: BatchAggregator) -> np.ndarray:
        return _sum_over_batches(vectors, num_tasks, summand) / count

    shift = Centring(np.array(origin), int(np.frexp(max_abs)[1]))
    centring = replace(
        shift, offset=compute_mean(lambda batch: shift(batch).sum(axis=0))
    )

    def multiply_by_covariance(block: np.ndarray) -> np.ndarray:
        return compute_mean(
            lambda batch: (centred := centring(batch)).T @ (centred @ block)
        ).reshape(block.shape)

    variances, axes = solver.leading_pairs(
        multiply_by_covariance, dimension, num_components
    )
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))])
    model = Whitening(count, centring, axes, variances)

    def sum_second_moments(batch: np.ndarray) -> np.ndarray:
        whitened = model(batch)
        return np.append(np.square(centring(batch)).sum(), whitened.T @ whitened)

    trace, *covariance = compute_mean(sum_second_moments)
    error = np.abs(covariance - np.eye(len(variances)).ravel()).max(initial=0)
    return replace(model, total_variance=float(trace), identity_error=float(error))


def whiten(embeddings: DataFrame, whitening: Whitening) -> DataFrame:
    """Add `whitened`: the centred `embedding` projected onto each component and divided by its standard deviation.

    The result is null for vectors that are null or empty, contain a null or non-finite element, or do not match the
    fitted dimension. Duplicate rows are preserved. Other columns pass through, except that an existing `whitened`
    column is replaced. Empty input returns no rows. No shuffle is required.
    """

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        whitened = whitening(_to_matrix(vectors, whitening.dimension))
        offsets = np.append(0, is_valid.cumsum()) * whitened.shape[1]
        return pa.ListArray.from_arrays(
            offsets, whitened.ravel(), mask=vectors.is_null()
        )

    limit_arrow_batch_size(embeddings.sparkSession)
    is_compatible = (size("embedding") == whitening.dimension) & lit(
        whitening.count > 0
    )
    return unpack_rows(
        pack_rows(embeddings, vector=when(is_compatible, _finite_vector())),
        whitened=project("vector"),
    )


def _finite_vector() -> Column:
    """Cast the embedding to an array of doubles, or return null unless all its elements are finite."""
    is_finite = expr(
        "forall(embedding, entry -> coalesce(abs(double(entry)) < double('inf'), false))"
    )
    return when(is_finite, col("embedding").cast("array<double>"))


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Return a matrix with one row per non-null vector."""
    return (
        vectors.flatten()
        .to_numpy()
        .reshape(len(vectors) - vectors.null_count, dimension)
    )


def _sum_over_batches(
    vectors: DataFrame, num_tasks: int, summand: BatchAggregator
) -> np.ndarray:
    """Tree-aggregate `summand` over all batches into a flattened sum. The input has at most `num_tasks` partitions."""
    sums = vectors.mapInArrow(partial(_partial_sum, summand=summand), vectors.schema)
    if num_tasks <= FAN_IN:
        return np.sum(
            [vector.values.to_numpy() for vector in sums.toArrow()["vector"]], axis=0
        )
    return _sum_over_batches(
        sums.repartition(ceil(num_tasks / FAN_IN)),
        ceil(num_tasks / FAN_IN),
        lambda batch: batch.sum(axis=0),
    )


def _partial_sum(
    batches: Iterable[pa.RecordBatch], summand: BatchAggregator
) -> Iterator[pa.RecordBatch]:
    terms = (
        summand(_to_matrix(batch["vector"], len(batch["vector"][0])))
        for batch in batches
        if len(batch)
    )
    if (first := next(terms, None)) is not None:
        yield pa.record_batch({"vector": [sum(terms, first).ravel()]})
