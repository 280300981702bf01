"""Whitening of embeddings: their leading principal components, each scaled to unit variance.

The covariance matrix is never built. Chebyshev-filtered subspace iteration keeps a
block of directions and sees the data only in passes that multiply the centred
vectors' covariance with the block. A polynomial of the covariance, built by its
recurrence over such passes, damps the part of the spectrum that is not wanted.
The filtered block is made orthogonal again, and the eigenvectors of the covariance
within it are the next block. This ends when the leading eigenvectors leave no
residual beyond rounding.

Vectors are stored centred in blocks of rows, so a pass is two matrix products for each
block. Tasks' results are added up in Spark; the driver holds one small block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.text import stored

#: Rows that are multiplied at a time.
BLOCK_ROWS = 4096


@dataclass
class Whitening:
    n: int  # vectors fitted on
    sums: list  # of each dimension, exact for whole numbers
    components: np.ndarray  # unit eigenvectors in columns, by falling eigenvalue
    eigenvalues: np.ndarray
    trace: float  # variance in all dimensions
    identity_error: float  # largest absolute entry of the whitened vectors' covariance minus the identity


def summed(rows: DataFrame, add_up: Callable[[Iterator[pa.RecordBatch]], np.ndarray], kind: str = "double") -> np.ndarray:
    """Entry-wise sum of the arrays that ``add_up`` makes of each task's rows, added in Spark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = add_up(batches)
        yield pa.RecordBatch.from_pydict({"entry": pa.array(np.arange(values.size)), "value": pa.array(values.ravel())})

    total = "decimal(38,0)" if kind == "long" else "double"
    entries = rows.mapInArrow(run, f"entry long, value {kind}").groupBy("entry").agg(F.sum(F.col("value").cast(total)).alias("value"))
    return np.array([r.value for r in sorted(entries.collect())])


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is there, holds finite entries only, and has the most frequent length."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    whole = vectors.where(F.col(column).isNotNull() & F.forall(column, finite))
    length = whole.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(column) == length.length) if length else whole


def centred(part: np.ndarray, n: int, sums: list) -> np.ndarray:
    """Vectors minus their mean; whole numbers lose its whole part exactly first."""
    if part.dtype.kind != "i":
        return part - np.array(sums) / n
    return (part - np.array([s // n for s in sums])) - np.array([s % n for s in sums]) / n


class CentredVectors:
    """The vectors minus their mean, stored in blocks of rows."""

    def __init__(self, vectors: DataFrame, column: str, n: int, sums: list) -> None:
        self.n, self.size = n, len(sums)

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, batch.num_rows, BLOCK_ROWS):
                    part = matrix(batch.column(0).slice(first, BLOCK_ROWS), len(sums))
                    yield pa.RecordBatch.from_pydict({"rows": [centred(part, n, sums).tobytes()]})

        self.blocks = stored(vectors.select(column).mapInArrow(pack, "rows binary"), "centred-vectors")

    def mean_of(self, shape: tuple, value: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """``value`` of each block of rows, summed over all blocks and divided by the number of vectors."""
        size = self.size

        def add_up(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros(shape)
            for batch in batches:
                for rows in batch.column(0):
                    total += value(np.frombuffer(rows.as_buffer()).reshape(-1, size))
            return total
        return summed(self.blocks, add_up).reshape(shape) / self.n

    def times(self, directions: np.ndarray) -> np.ndarray:
        """The product of the vectors' covariance with a block of directions, in one pass."""
        return self.mean_of(directions.shape, lambda part: part.T @ (part @ directions))

    def trace(self) -> float:
        return float(self.mean_of((1,), lambda part: np.array([np.square(part).sum()]))[0])


def spectrum_floor(data: CentredVectors, steps: int, rng: np.random.Generator) -> float:
    """A bound below the covariance's eigenvalues, from a few Lanczos steps."""
    basis = [rng.normal(size=data.size)]
    basis[0] /= np.linalg.norm(basis[0])
    within = np.zeros((steps, steps))
    for k in range(steps):
        image = data.times(basis[k][:, None])[:, 0]
        within[k, : k + 1] = within[: k + 1, k] = [b @ image for b in basis]
        for _ in range(2):  # once more, for what rounding left
            image = image - sum((b @ image) * b for b in basis)
        rest = np.linalg.norm(image)
        if rest <= 1e-9 * within[0, 0]:
            break
        basis.append(image / rest)
    return max(0.0, float(np.linalg.eigvalsh(within[: k + 1, : k + 1])[0] - rest))


def leading_components(
    data: CentredVectors, wanted: int, degree: int = 8, tolerance: float = 1e-13, turns: int = 100
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``wanted`` leading eigenvectors and eigenvalues, and the covariance's product with these eigenvectors.

    The result is certified: no eigenvector leaves a residual above ``tolerance`` times the largest eigenvalue. An
    error is raised if ``turns`` filters don't reach that.
    """
    rng = np.random.default_rng(0)
    width = min(data.size, wanted + max(8, wanted // 2))
    floor = spectrum_floor(data, 8, rng) if width < data.size else 0.0
    block = np.linalg.qr(rng.normal(size=(data.size, width)))[0]
    for _ in range(turns):
        image = data.times(block)
        within = block.T @ image
        values, turned = np.linalg.eigh((within + within.T) / 2)
        values, turned = values[::-1], turned[:, ::-1]
        block, image = block @ turned, image @ turned
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max()
        if residual <= tolerance * values[0] or values[0] <= 0:
            return block[:, :wanted], values[:wanted], image[:, :wanted]
        # the polynomial stays between -1 and 1 from the floor to the block's least value, and grows fast above it
        centre, half = (values[-1] + floor) / 2, max((values[-1] - floor) / 2, 1e-6 * values[0])
        before, now = block, (image - centre * block) / half
        for _ in range(degree - 1):
            before, now = now, 2 * (data.times(now) - centre * now) / half - before
            scale = np.abs(now).max()
            before, now = before / scale, now / scale
        block = np.linalg.qr(now)[0]
    raise ArithmeticError(f"components are not certified after {turns} filters: a residual is {residual:.3g}")


def fit_whitening(vectors: DataFrame, column: str, components: int = 32) -> Whitening | None:
    """Fit on all vectors; ``None`` if there is none.

    ``vectors`` come from ``usable`` and are arrays of doubles or longs. Directions without variance can't be whitened,
    so there may be fewer components than asked for.
    """
    first = vectors.select(F.size(column).alias("size")).first()
    if first is None or not first.size:
        return None
    size, whole = first.size, vectors.schema[column].dataType.elementType.typeName() == "long"

    def add_up(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(size + 1, np.int64 if whole else np.float64)
        for batch in batches:
            part = matrix(batch.column(0), size)
            total += np.append(part.sum(axis=0), part.dtype.type(len(part)))
        return total

    *sums, n = summed(vectors.select(column), add_up, "long" if whole else "double").tolist()
    n, sums = int(n), [int(s) if whole else s for s in sums]
    data = CentredVectors(vectors, column, n, sums)
    found, values, image = leading_components(data, min(components, size))
    real = values > 1e-12 * values[0]
    found, values, image = found[:, real], values[real], image[:, real]
    covariance = found.T @ image / np.sqrt(np.outer(values, values))
    error = np.abs(covariance - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, sums, found, values, data.trace(), float(error))


def whiten(vectors: DataFrame, column: str, fitted: Whitening) -> DataFrame:
    """Add the column ``whitened``: the centred vector along each component, divided by its standard deviation."""
    scaled = fitted.components / np.sqrt(fitted.eigenvalues)
    n, sums = fitted.n, fitted.sums

    def run(part: pa.Array) -> pa.Array:
        values = centred(matrix(part, len(sums)), n, sums) @ scaled
        edges = np.arange(len(values) + 1, dtype=np.int32) * scaled.shape[1]
        return pa.ListArray.from_arrays(pa.array(edges), pa.array(values.ravel()))
    run.__annotations__ = {"part": pa.Array, "return": pa.Array}
    return vectors.withColumn("whitened", F.arrow_udf(run, "array<double>")(column))
