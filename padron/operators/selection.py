"""Tiles of equal size from the few rows at their edges, found by distributed selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.operators.ranking import ntile_of


def _place(row: Sequence, df: DataFrame, order: Sequence[str]) -> Column:
    """A row's values as a constant that compares with ``struct(order)``."""
    return F.struct(*[F.lit(v).cast(df.schema[c].dataType).alias(c) for v, c in zip(row, order)])


def _key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def rows_at(df: DataFrame, order: Sequence[str], positions: Sequence[int], total: int, sample: int = 4_000) -> list[tuple[tuple, int]]:
    """The rows at some 0-based positions of ``df`` in ascending order (NULL first).

    Each is given as its values of ``order`` and the number of rows before the
    first one with these values.  No row is moved: a small random sample of the
    rows that are still in question gives two values around each position, one
    pass counts the rows below and up to them, and only those between stay in
    question, until they are few enough to be looked at.  The counts are exact,
    so the sample only decides how fast the search ends.
    """
    place = F.struct(*order)
    below = lambda row: F.lit(False) if row is None else place < _place(row, df, order)
    up_to = lambda row: F.lit(True) if row is None else place <= _place(row, df, order)
    found: dict[int, tuple[tuple, int]] = {}
    # By position: the values on both sides of it (None: no limit), the rows up to the lower one, and those between.
    ranges: dict[int, tuple[tuple | None, tuple | None, int, int]] = {p: (None, None, 0, total) for p in positions}
    attempt = 0
    while ranges:
        attempt += 1
        between = F.lit(False)
        for low, high, _, _ in ranges.values():
            between |= (F.lit(True) if low is None else ~up_to(low)) & (F.lit(True) if high is None else below(high))
        rows = df.where(between).select(*order)
        fraction = min(1.0, sample / max(size for *_, size in ranges.values()))
        drawn = sorted(map(tuple, (rows if fraction == 1.0 else rows.sample(fraction, seed=attempt)).collect()), key=_key)
        bounds = {}
        for position, (low, high, before, size) in ranges.items():
            own = [r for r in drawn if (low is None or _key(r) > _key(low)) and (high is None or _key(r) < _key(high))]
            if fraction == 1.0:
                row = own[position - before]
                found[position] = row, before + own.index(row)
                continue
            at, spread = (position - before) / size * len(own), 1.5 * len(own) ** 0.5 + 1
            bounds[position] = (
                own[int(at - spread)] if at >= spread else low, own[int(at + spread)] if at + spread < len(own) else high)
        if not bounds:
            break
        counts = df.agg(*[
            F.count_if(condition).alias(f"{name}_{position}")
            for position, (low, high) in bounds.items()
            for name, condition in (
                ("low", below(low)), ("after_low", F.lit(False) if low is None else up_to(low)),
                ("high", F.lit(True) if high is None else below(high)), ("after_high", up_to(high)))
        ]).first()
        left = {}
        for position, (low, high) in bounds.items():
            edges = [counts[f"{name}_{position}"] for name in ("low", "after_low", "high", "after_high")]
            if edges[0] <= position < edges[1]:
                found[position] = low, edges[0]
            elif edges[2] <= position < edges[3]:
                found[position] = high, edges[2]
            elif edges[1] <= position < edges[2]:
                left[position] = low, high, edges[1], edges[2] - edges[1]
            else:  # the sample missed the position; another one is drawn from the same range
                left[position] = ranges[position]
        ranges = left
    return [found[p] for p in positions]


def with_tiles(df: DataFrame, order: Sequence[str], tiles: int, name: str) -> DataFrame:
    """Attach SQL's ``ntile(tiles)`` in the ascending order of ``order`` (NULL first).

    The first row of each tile is found by selection, and every row is compared
    with these few; no row gets a number and none is shuffled.  Only where
    rows with equal values of ``order`` lie on both sides of an edge are these
    rows counted and dealt out.
    """
    total = df.count()
    small, larger = divmod(total, tiles)
    starts = [i * small + min(i, larger) for i in range(1, tiles)]
    starts = [s for s in starts if s < total]
    edges = rows_at(df, order, starts, total) if starts else []
    place = F.struct(*order)
    tile = F.lit(1)
    divided: dict[tuple, int] = {}
    for start, (row, before) in zip(starts, edges):
        tile += (place >= _place(row, df, order)).cast("int")
        if before < start:
            divided[row] = before
    if not divided:
        return df.withColumn(name, tile)
    copies = F.lit(False)
    for row in divided:
        copies |= place == _place(row, df, order)
    found = df.where(~copies).withColumn(name, tile)
    for row, before in divided.items():
        alike = df.where(place == _place(row, df, order)).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
        ahead = F.sum("__copies").over(Window.orderBy(*df.columns).rowsBetween(Window.unboundedPreceding, -1))
        alike = alike.withColumn("__ahead", F.coalesce(ahead, F.lit(0)) + before)
        alike = alike.withColumn("__copy", F.explode(F.expr("sequence(0L, __copies - 1)")))
        each = alike.select(*df.columns, (F.col("__ahead") + F.col("__copy")).alias("__at"))
        found = found.unionByName(each.select(*df.columns, ntile_of(F.col("__at"), F.lit(total), tiles).alias(name)))
    return found
