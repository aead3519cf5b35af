"""Whitens embedding vectors along their leading principal components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm.text import stored

_TINY = 1e-13


def _exact(x: np.ndarray, bound: Callable[[int], int]) -> np.ndarray:
    """``x`` as it is if ``bound`` of its largest entry fits 64 bits, else with Python's integers."""
    return x if bound(max(-int(x.min()), int(x.max()))) < 2**63 else x.astype(object)


def _moments(x: np.ndarray) -> np.ndarray:
    """Rows, and sums and sums of squares of each dimension."""
    x = _exact(x, lambda most: len(x) * most**2)
    return np.vstack([np.full(x.shape[1], len(x)), x.sum(axis=0), (x * x).sum(axis=0)]).astype(object)


@dataclass(frozen=True)
class Whitening:
    """Leading components of ``count`` centred vectors with per-dimension sums ``sums``.

    ``components`` holds one unit vector per column, ``variances`` its
    variance and ``total`` the variance of all dimensions together.
    """

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array([s / self.count for s in self.sums])

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.variances))

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distances of ``count * x`` from ``sums``; None beyond 64 bits."""
        x = _exact(x, lambda most: x.shape[1] * (self.count * most + max(map(abs, self.sums))) ** 2)
        apart = self.count * x - np.array(self.sums, x.dtype)
        return [v if v < 2**63 else None for v in (apart * apart).sum(axis=1).tolist()]


def scaled_vectors(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """The rows with a usable vector, which ``x`` holds as ``floor(scale * entry)``.

    Null vectors and those with null, infinite or NaN entries are dropped, and
    so are vectors that are empty or not of the commonest length.
    """
    entry = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    usable = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0)).where(F.forall(column, entry))
    commonest = usable.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), "length").first()
    x = F.transform(column, lambda c: F.floor(c.cast("double") * scale))
    return usable.where(F.size(column) == (commonest["length"] if commonest else 0)).withColumn("x", x)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> list:
    """The sum of ``part`` over all blocks of rows, as a flat list.

    Each task adds up its own blocks, and Spark adds the tasks' results place by place.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch)) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            values = pa.array(total.ravel().tolist(), pa.float64() if kind == "double" else pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), values], names=["place", "value"])

    sums = rows.select("x").mapInArrow(add, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return [row["value"] for row in sums.orderBy("place").collect()]


def _orthonormal(block: np.ndarray, basis: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal directions of ``block`` outside ``basis``, and the block's coefficients on them."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
    left, sizes, _ = np.linalg.svd(block, full_matrices=False)
    left = left[:, sizes > least]
    unit = np.linalg.qr(left - basis @ (basis.T @ left))[0]
    return unit, unit.T @ block


def fit_whitening(rows: DataFrame, components: int = 4, seed: int = 7) -> Whitening | None:
    """Leading principal components of the rows' integer vectors ``x``; None without rows.

    Golub-Kahan-Lanczos bidiagonalisation of the centred matrix X.  A step
    goes over the rows once: each task forms its rows of ``X v``, and from them
    its share of ``X' u``.  The left vectors are never stored: each is X times
    a short vector, so the products that came back suffice to keep both sides
    orthogonal to all earlier vectors.  The singular values of the small
    bidiagonal matrix are the standard deviations.  Steps take blocks of as
    many vectors as components are wanted, so equal variances are all found.
    Components with less than a 10^-12th of all variance are left out.
    """
    sums = _summed(rows, _moments, "decimal(38,0)")
    if not sums:
        return None
    dims = len(sums) // 3
    count, first, second = int(sums[0]), [int(s) for s in sums[dims : 2 * dims]], [int(s) for s in sums[2 * dims :]]
    total = sum(count * q - s * s for s, q in zip(first, second)) / count**2
    found = Whitening(count, first, np.empty((dims, 0)), np.empty(0), total)
    centred = found.centred
    scale = (total * count) ** 0.5
    start = np.random.default_rng(seed).standard_normal((dims, min(components, dims)))
    right, _ = _orthonormal(start, np.empty((dims, 0)), 0.0)
    rights, products, makers = np.empty((dims, 0)), np.empty((dims, 0)), np.empty((dims, 0))
    small = np.empty((0, 0))  # the bidiagonal matrix, by blocks
    above = np.empty((0, right.shape[1]))  # its block above the next one on the diagonal
    while right.shape[1] and scale:
        maker = right - makers @ (products.T @ right)

        def step(x: np.ndarray) -> np.ndarray:
            own = centred(x)
            left = own @ maker
            return np.vstack([own.T @ left, left.T @ left])

        both = np.array(_summed(rows, step)).reshape(dims + right.shape[1], -1)
        squares, turn = np.linalg.eigh(both[dims:])
        kept = squares > _TINY * scale**2
        unit = turn[:, kept] / np.sqrt(squares[kept])
        diagonal = np.sqrt(squares[kept])[:, None] * turn[:, kept].T
        product = both[:dims] @ unit
        grown = np.zeros((small.shape[0] + len(diagonal), small.shape[1] + right.shape[1]))
        grown[: small.shape[0], : small.shape[1]] = small
        grown[small.shape[0] - len(above) : small.shape[0], small.shape[1] :] = above
        grown[small.shape[0] :, small.shape[1] :] = diagonal
        small = grown
        rights, products, makers = np.hstack([rights, right]), np.hstack([products, product]), np.hstack([makers, maker @ unit])
        right, rest = _orthonormal(product - right @ diagonal.T, rights, _TINY * scale)
        above = rest.T
        lefts, deviations, turned = np.linalg.svd(small)
        missed = np.linalg.norm(rest @ lefts[len(small) - len(diagonal) :, :components], axis=0) if len(rest) else np.zeros(1)
        if small.shape[1] >= components and missed.max(initial=0.0) <= _TINY * scale:
            break
    if not scale:
        return found
    wanted = deviations[:components]
    wanted = wanted[wanted**2 > 10 * _TINY * scale**2]
    found = Whitening(count, first, rights @ turned[: len(wanted)].T, wanted**2 / count, total)
    spread = np.array(_summed(rows, lambda x: found.whiten(x).T @ found.whiten(x))).reshape(len(wanted), -1) / count
    return Whitening(count, first, found.components, found.variances, total, float(np.abs(spread - np.eye(len(wanted))).max()))


def whiten_vectors(vectors: DataFrame, column: str = "embedding", scale: int = 256, components: int = 4) -> DataFrame:
    """The rows with a usable vector, and their place along the leading components.

    Adds ``x`` (the vector in whole numbers, see ``scaled_vectors``), ``n``
    (distinct vectors, which the components are fitted to, so that copies do not
    weigh), ``deviation`` (exact sum of squares of ``n * x`` less the sums of
    all distinct vectors; null beyond 64 bits), ``whitened`` (one value per
    component, of unit variance), ``explained`` (shares of all variance) and
    ``identity_error`` (largest difference of the whitened vectors' covariance
    from the identity).  Columns of these names are replaced, others are
    kept.  If all vectors are equal the lists are empty; without usable vectors
    the result has no rows.
    """
    rows = scaled_vectors(vectors, column, scale)
    added = "n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    rows = rows.drop(*[part.split()[0] for part in added.split(", ")])
    found = fit_whitening(stored(rows.select("x").distinct(), "vectors"), components)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, size = _matrix(batch), batch.num_rows
            new = [pa.array([found.count] * size, pa.int64()), pa.array(found.deviations(x), pa.int64()),
                   pa.array(list(found.whiten(x)), pa.list_(pa.float64())),
                   pa.array([(found.variances / found.total).tolist() if found.total else []] * size, pa.list_(pa.float64())),
                   pa.array([found.identity_error] * size)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *names])

    names = [part.split()[0] for part in added.split(", ")]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(place, f"{kinds}, {added}")
