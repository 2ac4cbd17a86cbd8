"""Whitening of embeddings by their leading principal components, found without a covariance matrix.

Chebyshev-filtered subspace iteration: a small block of directions is multiplied by the covariance
again and again, each time by one pass over the vectors in Spark (the centred rows times the block,
and their transpose times that). The passes follow the recurrence of a Chebyshev polynomial, which
stays small over the part of the spectrum that isn't wanted and grows quickly above it. After each
filter the block is made orthonormal, turned onto the axes of the covariance within it (Rayleigh-Ritz)
and judged by its residuals; the work ends when these are at the limit of double precision. Only
matrices of dimension times block width are held outside Spark.
"""

import decimal
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.rows import cut

# Components become whole numbers of this fraction.
SCALE = 256
BLOCK_WIDTH = 32
MAX_DEGREE = 16
# Filters stop growing the largest direction here, so the others don't drown in its rounding errors.
MAX_GROWTH = 1e8
BOUND_STEPS = 8
# Every pass starts one task for so many bytes of vectors, so small tables don't pay for empty tasks.
TASK_BYTES = 8 << 20
# Residuals, and eigenvalues, below this share of the largest eigenvalue are rounding errors.
PRECISION = 1e-14


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def gathered(fit: DataFrame, rows: int, dimension: int) -> DataFrame:
    """`fit` in as few partitions as its size needs, however many it was computed in."""
    return fit.coalesce(max(1, math.ceil(rows * dimension * 8 / TASK_BYTES)))


def covariance_times(fit: DataFrame, mean: np.ndarray, rows: int):
    """A function that multiplies a matrix by the covariance of the column `x` of `fit`, in one pass
    that sums inside every task before anything is exchanged."""
    def multiply(block: np.ndarray) -> np.ndarray:
        def partial(batches):
            total = np.zeros(block.shape)
            for batch in batches:
                centred = _matrix(batch.column(0)) - mean
                total += centred.T @ (centred @ block)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], names=["entry", "value"])

        sums = (fit.select("x").mapInArrow(partial, "entry int, value double")
                .groupBy("entry").agg(F.sum("value").alias("value")).toPandas())
        product = np.zeros(block.size)
        product[sums["entry"]] = sums["value"]
        return product.reshape(block.shape) / rows
    return multiply


def _least_eigenvalue(multiply, dimension: int, random) -> float:
    """A cautious lower bound of the spectrum, from a few Lanczos steps."""
    own = random.normal(size=dimension)
    basis, diagonal, beside = [own / np.linalg.norm(own)], [], []
    for _ in range(min(BOUND_STEPS, dimension)):
        following = multiply(basis[-1][:, None])[:, 0]
        diagonal.append(following @ basis[-1])
        for vector in basis + basis:
            following = following - (following @ vector) * vector
        beside.append(np.linalg.norm(following))
        if beside[-1] <= PRECISION * max(diagonal):
            break
        basis.append(following / beside[-1])
    steps = np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1)
    return max(0.0, np.linalg.eigvalsh(steps)[0] - beside[-1])


def leading_components(multiply, dimension: int, count: int, width: int = BLOCK_WIDTH):
    """The `count` largest eigenvalues, in falling order, and their unit eigenvectors as columns."""
    random = np.random.default_rng(0)
    width = min(dimension, max(width, 2 * count))
    low = _least_eigenvalue(multiply, dimension, random) if width < dimension else 0.0
    block, best = np.linalg.qr(random.normal(size=(dimension, width)))[0], math.inf
    while True:
        product = multiply(block)
        inside = block.T @ product
        values, turn = np.linalg.eigh((inside + inside.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residual = np.linalg.norm((product - block * values)[:, :count], axis=0).max()
        # Rounding errors keep residuals from falling below a floor: stop there too.
        if residual <= PRECISION * values[0] or (residual <= 1e3 * PRECISION * values[0] and residual > best / 2):
            return values[:count], block[:, :count]
        best = min(best, residual)
        # All below the smallest value inside the block is unwanted.
        half = max((values[-1] - low) / 2, PRECISION * values[0])
        middle = values[-1] - half
        growth = math.acosh(max((values[0] - middle) / half, 1 + PRECISION))
        degree = max(1, min(MAX_DEGREE, int(math.acosh(MAX_GROWTH) / growth)))
        before, now = block, (product - middle * block) / half
        for _ in range(degree - 1):
            before, now = now, 2 * (multiply(now) - middle * now) / half - before
        block = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]


def _whole_vectors(embeddings: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """vec_id and x: the vectors as whole numbers, without those that aren't complete. Of vectors of
    different lengths, those of the commonest length (the longer, if equally common) stay."""
    complete = F.forall(vector_col, lambda c: F.coalesce(F.abs(c.cast("double")) < math.inf, F.lit(False)))
    rows = embeddings.filter(F.col(vector_col).isNotNull() & complete & (F.size(vector_col) > 0)).select(
        F.col(id_col).alias("vec_id"),
        F.transform(vector_col, lambda c: F.floor(c.cast("double") * SCALE).cast("long")).alias("x"))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.filter(F.size("x") == (lengths["length"] if lengths else 0))


def whiten(embeddings: DataFrame, components: int = 4, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Each vector in the coordinates of the leading principal components, scaled to variance 1.

    One row per vector and component (numbered from 1 by falling variance): vec_id, component, n,
    deviation, whitened, explained and identity_error. Means and covariance are those of the n
    distinct vectors, so copies don't pull the axes towards themselves; copies of vectors and of ids
    are whitened like any other row. deviation is the exact sum over dimensions of (n*x - sum)^2, in
    whole numbers; explained the component's share of the variance; identity_error tells how far the
    covariance of the whitened vectors is from the identity.

    Vectors that are null, empty or hold null, NaN or infinite entries are left out, as are those of
    another length than most. Directions without variance are no components, so equal vectors, a
    single one, or an empty table give no rows.
    """
    rows = _whole_vectors(embeddings, id_col, vector_col)
    fit = cut(rows.select("x").distinct())
    entries = fit.select(F.posexplode("x").alias("place", "x")).groupBy("place").agg(
        F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(20,0)")).alias("sum"),
        F.sum((F.col("x") * F.col("x")).cast("decimal(20,0)")).alias("squares")).orderBy("place").collect()
    n, sums = (entries[0]["n"] if entries else 0), [int(entry["sum"]) for entry in entries]
    trace = sum(n * int(entry["squares"]) - own * own for entry, own in zip(entries, sums)) / (n * n or 1)
    result = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not trace:
        return rows.sparkSession.createDataFrame([], f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, {result}")
    mean = np.array([own / n for own in sums])
    multiply = covariance_times(gathered(fit, n, len(sums)), mean, n)
    values, vectors = leading_components(multiply, len(sums), min(components, len(sums)))
    real = values > 1e3 * PRECISION * values[0]
    values, axes = values[real], vectors[:, real] / np.sqrt(values[real])
    error = float(np.abs(axes.T @ multiply(axes) - np.eye(len(values))).max())

    @F.arrow_udf("deviation decimal(38,0), whitened array<double>")
    def project(x: pa.Array) -> pa.Array:
        own = _matrix(x)
        # Whole numbers of any size where the sum might not fit into 64 bits.
        largest = n * int(np.abs(own).max(initial=0)) + max(map(abs, sums))
        kind = np.int64 if largest ** 2 * len(sums) < 1 << 63 else object
        off = n * own.astype(kind) - np.array(sums, dtype=kind)
        deviations = [decimal.Decimal(int(value)) for value in (off * off).sum(axis=1)]
        white = (own - mean) @ axes
        return pa.StructArray.from_arrays(
            [pa.array(deviations, pa.decimal128(38, 0)),
             pa.ListArray.from_arrays(pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32()), pa.array(white.ravel()))],
            names=["deviation", "whitened"])

    explained = F.array(*[F.lit(float(value / trace)) for value in values])
    return (rows.select("vec_id", project("x").alias("found"))
            .select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"),
                    F.lit(error).alias("identity_error")))
