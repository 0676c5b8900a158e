"""Whiten embeddings: rotate and scale them to uncorrelated components of variance one.

The leading eigenvectors of the covariance come from Chebyshev-filtered subspace
iteration. The covariance V itself is never formed; all that is asked of the data
is V times a narrow block Q, one distributed pass over the centred vectors. A
recurrence over such passes applies a Chebyshev polynomial that stays small on the
unwanted part of the spectrum and grows fast above it. QR and a Rayleigh-Ritz step
then turn the block into estimates of eigenvectors. An estimate is final when its
residual certifies it; final ones are taken out of the block, so that they don't
drown the weaker ones.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CERTIFIED = 1e-13  # largest residual of an eigenvector, as a share of the largest eigenvalue
GROWTH = 1e6  # by how much one filter may raise the strongest component above the weakest wanted one
MOST_DEGREES = 24
MOST_FILTERS = 60
FLAT = 1e-12  # eigenvalues below this share of the largest count as zero
PARTITION_BYTES = 16 << 20  # of packed vectors; each pass has a task for so many
MOST_SUMS = 128  # a pass with more tasks than this adds up their sums in further tasks first


class Fit(NamedTuple):
    """What whitening needs: ``n`` distinct vectors, their sums, eigenvectors and eigenvalues."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


class _Blocks:
    """Distinct vectors, packed into binary blocks, with passes over them.

    There are many passes and each does little, so the blocks lie in as few
    partitions as their size and the number of cores allow, and a pass ends without
    a shuffle unless there are very many.
    """

    def __init__(self, vectors: DataFrame, size: int, most: int) -> None:
        """``most``: how many vectors there are, or more."""
        self.size = size

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data = batch["x"].flatten().to_numpy(zero_copy_only=False).astype("<i8").tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["block"])

        parts = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-most * size * 8 // PARTITION_BYTES))
        self.blocks = vectors.coalesce(parts).mapInArrow(pack, "block binary").checkpoint().rdd
        counted = self.total(lambda x: np.array([len(x), *x.sum(0).tolist()], object))
        self.n, self.sums = counted[0], counted[1:].tolist()

    def total(self, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of what ``of`` gives for each block."""
        size = self.size
        found = self.blocks.map(lambda row: of(np.frombuffer(row.block, "<i8").reshape(-1, size)))
        return found.treeReduce(operator.add, depth=1 if found.getNumPartitions() <= MOST_SUMS else 2)

    def product(self, right: np.ndarray, left: np.ndarray | None = None) -> np.ndarray:
        """The covariance times ``right``, or ``left`` transposed times that."""
        centre = centring(self.n, self.sums)

        def multiply(x: np.ndarray) -> np.ndarray:
            x = centre(x)
            return (x if left is None else x @ left).T @ (x @ right)

        return self.total(multiply) / self.n

    def total_variance(self) -> float:
        centre = centring(self.n, self.sums)
        return float(self.total(lambda x: (centre(x) ** 2).sum())) / self.n


def centring(n: int, sums: list[int]):
    """A function that subtracts the mean; its whole part goes first, so that nothing is rounded twice."""
    whole = np.array([s // n for s in sums], np.int64)
    part = np.array([s % n / n for s in sums])
    return lambda x: (x - whole) - part


def lowest_eigenvalue(blocks: _Blocks, steps: int = 12) -> float:
    """About the smallest eigenvalue, rather too low than too high, by a few Lanczos steps."""
    start = np.random.default_rng(2).normal(size=blocks.size)
    basis, rest = np.zeros((blocks.size, 0)), start / np.linalg.norm(start)
    step = np.zeros((0, 0))
    for _ in range(min(steps, blocks.size)):
        basis = np.c_[basis, rest]
        image = blocks.product(basis[:, -1:])[:, 0]
        rest = image - basis @ (basis.T @ image)
        rest -= basis @ (basis.T @ rest)
        step = np.pad(step, (0, 1))
        step[:, -1] = step[-1] = basis.T @ image
        length = np.linalg.norm(rest)
        if length <= FLAT * np.abs(step).max():
            break
        rest = rest / length
    values, turn = np.linalg.eigh(step)
    return max(0.0, values[0] - 2 * length * abs(turn[-1, 0]))


def _filter(
    blocks: _Blocks, block: np.ndarray, done: np.ndarray, low: float, edge: float, top: float, degree: int
) -> np.ndarray:
    """Apply a Chebyshev polynomial that is small from ``low`` to ``edge`` and one at ``top``."""
    half, middle = (edge - low) / 2, (edge + low) / 2
    scale = first = half / (top - middle)
    before, now = block, (blocks.product(block) - middle * block) * (scale / half)
    for _ in range(degree - 1):
        now -= done @ (done.T @ now)
        following = 1 / (2 / first - scale)
        before, now = now, (blocks.product(now) - middle * now) * (2 * following / half) - scale * following * before
        scale = following
    return now - done @ (done.T @ now)


def leading_eigenvectors(blocks: _Blocks, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of the covariance, falling, and their eigenvectors as columns."""
    size = blocks.size
    block = np.linalg.qr(np.random.default_rng(1).normal(size=(size, min(size, 2 * wanted))))[0]
    done, values, largest = np.zeros((size, 0)), np.zeros(0), 0.0
    low = lowest_eigenvalue(blocks)
    for _ in range(MOST_FILTERS):
        image = blocks.product(block)
        ritz, turn = np.linalg.eigh(block.T @ image)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        largest = max(largest, ritz[0])
        residual = np.linalg.norm(image - block * ritz - done @ (done.T @ image), axis=0)
        final = int(np.argmax(np.r_[residual > CERTIFIED * largest, True]))
        done, values = np.c_[done, block[:, :final]], np.r_[values, ritz[:final]]
        block, ritz = block[:, final:], ritz[final:]
        left = wanted - len(values)
        if left <= 0 or not block.shape[1]:
            order = np.argsort(-values, kind="stable")[:wanted]
            return values[order], done[:, order]
        edge = max(ritz[-1], 1.001 * low, FLAT * largest)
        outside = np.maximum((2 * ritz - edge - low) / (edge - low), 1)  # where the unwanted part is from -1 to 1
        reach = np.arccosh(outside[0]) - np.arccosh(outside[min(left, len(ritz)) - 1])
        degree = int(np.clip(np.log(GROWTH) / max(reach, 1e-9), 2, MOST_DEGREES))
        block = _filter(blocks, block, done, low, edge, max(ritz[0], 1.001 * edge), degree)
        block = np.linalg.qr(block - done @ (done.T @ block))[0]
    raise ArithmeticError(f"only {len(values)} of {wanted} eigenvectors were certified in {MOST_FILTERS} filters")


def whole_vectors(rows: DataFrame, key: str, vector: str, scale: float, offset: int) -> DataFrame:
    """``vec_id, x``: the vectors that have only finite components, in whole numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    x = F.transform(vector, lambda c: F.floor(F.lit(scale) * c.cast("double")).cast("long") + offset)
    return rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite).select(F.col(key).alias("vec_id"), x.alias("x"))


def fit(vectors: DataFrame, size: int, wanted: int, most: int) -> Fit:
    """Fit on each distinct ``x`` once; there are ``most`` vectors in all."""
    blocks = _Blocks(vectors.select("x").distinct(), size, most)
    total = blocks.total_variance()
    if total == 0:
        return Fit(blocks.n, blocks.sums, np.zeros((size, 0)), np.zeros(0), 0.0, 0.0)
    variances, components = leading_eigenvectors(blocks, min(wanted, size, max(1, blocks.n - 1)))
    real = variances > FLAT * variances[0]
    variances, components = variances[real], components[:, real]
    components = components * np.sign(components[np.abs(components).argmax(0), np.arange(len(variances))])
    scaled = components / np.sqrt(variances)
    error = np.abs(blocks.product(scaled, scaled) - np.eye(len(variances))).max()
    return Fit(blocks.n, blocks.sums, components, variances, total, float(error))


def whiten(
    rows: DataFrame, wanted: int = 16, scale: float = 64.0, offset: int = 1_000_000, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``: a row for each vector and component.

    Components are first turned into whole numbers, ``floor(scale * c) + offset``,
    so that sums are exact. The covariance is that of the ``n`` distinct vectors.
    ``deviation`` is the squared distance from their mean, times ``n`` squared; null
    where it doesn't fit a long. ``explained`` is a component's share of the whole
    variance. ``identity_error`` is how far the covariance of the whitened vectors,
    measured in a pass of its own, is from the identity.

    Null and empty vectors and those with null or non-finite components are left
    out, and so are those of another length than most. Repeated rows are whitened
    alike and change nothing. Directions without variance are no components, so
    equal vectors, like an empty table, give an empty table. Further columns are
    ignored.
    """
    given = whole_vectors(rows, key, vector, scale, offset)
    kind = given.schema["vec_id"].dataType.simpleString()
    out = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    common = given.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return rows.sparkSession.createDataFrame([], out)
    size, most = common
    given = given.where(F.size("x") == size)
    model = fit(given, size, wanted, most)
    centre, count = centring(model.n, model.sums), len(model.variances)
    scaled, shares = model.components / np.sqrt(model.variances), model.variances / model.total if count else model.variances
    whole = [s // model.n for s in model.sums]
    rest = np.array([s - model.n * w for s, w in zip(model.sums, whole, strict=True)])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            away = model.n * (x - np.array(whole)) - rest
            fits = (away.astype(np.float64) ** 2).sum(1) < 2**63 * (1 - 1e-9)
            deviation = pa.array((away**2).sum(1), mask=~fits)
            row, component = np.divmod(np.arange(len(x) * count), max(count, 1))
            columns = [
                batch["vec_id"].take(pa.array(row)),
                pa.array((component + 1).astype(np.int32)),
                pa.array(np.full(len(row), model.n)),
                deviation.take(pa.array(row)),
                pa.array((centre(x) @ scaled).ravel()),
                pa.array(shares[component]),
                pa.array(np.full(len(row), model.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in out.split(", ")])

    return given.mapInArrow(project, out)
