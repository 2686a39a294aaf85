"""Exact equal-count tiles (``NTILE``) and ranks over a whole DataFrame, without sorting it in one task.

A tile needs no positions, only the rows at which one tile ends and the next
begins. These are found by selection: some rows drawn at random serve as pivots,
counting the rows before the two pivots around a wanted position narrows its
range, and the next round looks at that range alone. Once a range has no more
rows than pivots are drawn, all of its rows are pivots and the wanted one is
read off. A row's tile is then one plus the number of boundaries it sorts after.

Ties are split by the order itself, so callers give a total order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import bounded_broadcast, ensure_checkpoint_dir

# Pivots drawn per round: the most rows that a selection brings to the driver.
PIVOT_ROWS = 20_000
# How far from the estimate the two pivots around a position lie, in standard errors of the estimate.
_MARGIN = 3


@dataclass(frozen=True)
class SortKey:
    """One column of a total order: direction and NULL placement."""

    column: str
    descending: bool = False
    nulls_first: bool = True

    def order(self) -> Column:
        c = F.col(self.column)
        if self.descending:
            return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()

    def after(self, value) -> Column:
        """True where the row's column sorts strictly after ``value``."""
        c = F.col(self.column)
        if value is None:
            return c.isNotNull() if self.nulls_first else F.lit(False)
        beyond = (c < F.lit(value)) if self.descending else (c > F.lit(value))
        return F.coalesce(beyond, F.lit(not self.nulls_first))

    def equal(self, value) -> Column:
        return F.col(self.column).eqNullSafe(F.lit(value))


def sorts_after(keys: list[SortKey], cut: tuple) -> Column:
    """True where the row sorts strictly after the ``cut`` values in the order ``keys``."""
    result = F.lit(False)
    for key, value in reversed(list(zip(keys, cut, strict=True))):
        result = key.after(value) | (key.equal(value) & result)
    return result


def equals(keys: list[SortKey], cut: tuple) -> Column:
    return reduce(lambda a, b: a & b, [key.equal(value) for key, value in zip(keys, cut, strict=True)])


def tile_bounds(n: int, tiles: int) -> list[int]:
    """Last position of each of the first ``tiles - 1`` equal-count tiles of ``n`` rows."""
    q, r = divmod(n, tiles)
    return [t * q + min(t, r) for t in range(1, tiles)]


def tile_of(keys: list[SortKey], cuts: list[tuple]) -> Column:
    """The tile of a row, given the last row of every tile but the highest."""
    return reduce(lambda a, b: a + b, [sorts_after(keys, cut).cast("int") for cut in cuts], F.lit(1)).cast("int")


def rows_at(df: DataFrame, keys: list[SortKey], positions: list[int], rows: int, before: int = 0) -> dict[int, tuple]:
    """The keys of the rows at ``positions`` (from 1) of the order ``keys``.

    ``df`` holds the ``rows`` rows that follow the first ``before`` ones.
    """
    drawn = df.select(*[k.column for k in keys])
    if rows > PIVOT_ROWS:
        drawn = drawn.sample(fraction=0.9 * PIVOT_ROWS / rows, seed=11)
    pivots = [tuple(r) for r in drawn.orderBy(*[k.order() for k in keys]).collect()]
    if rows <= PIVOT_ROWS:
        return {p: pivots[p - before - 1] for p in positions}

    margin = int(_MARGIN * len(pivots) ** 0.5 / 2) + 1
    near = {int((p - before) * len(pivots) / rows) + side for p in positions for side in (-margin, margin)}
    chosen = [pivots[i] for i in sorted(near) if 0 <= i < len(pivots)]
    counts = df.agg(*[c for pivot in chosen for c in (F.count_if(sorts_after(keys, pivot)), F.count_if(equals(keys, pivot)))]).first()
    # Positions that each pivot's equals take: after the first, up to the last.
    last = [before + rows - after for after in counts[::2]]
    first = [end - same for end, same in zip(last, counts[1::2], strict=True)]

    found: dict[int, tuple] = {}
    ranges: dict[int, list[int]] = {}
    for p in positions:
        # The number of pivots that lie wholly before the position.
        passed = sum(end < p for end in last)
        if passed < len(chosen) and first[passed] < p:
            found[p] = chosen[passed]
        else:
            ranges.setdefault(passed, []).append(p)
    for passed, wanted in ranges.items():
        part, start, end = df, before, before + rows
        if passed:
            part, start = part.where(sorts_after(keys, chosen[passed - 1])), last[passed - 1]
        if passed < len(chosen):
            part, end = part.where(~sorts_after(keys, chosen[passed]) & ~equals(keys, chosen[passed])), first[passed]
        found |= rows_at(part, keys, wanted, end - start, start)
    return found


def assign_tiles(df: DataFrame, specs: list[tuple[str, list[SortKey]]], tiles: int = 5) -> DataFrame:
    """Add one tile column per ``(name, keys)``, equal to ``NTILE(tiles) OVER (ORDER BY keys)``."""
    ensure_checkpoint_dir(df.sparkSession)
    stored = df.checkpoint()
    n = stored.count()
    columns = {}
    for name, keys in specs:
        bounds = tile_bounds(n, tiles)
        cuts = rows_at(stored, keys, sorted(set(bounds) - {0}), n) if n else {}
        columns[name] = tile_of(keys, [cuts[b] for b in bounds if b in cuts])
    return stored.withColumns(columns)


def global_positions(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with ``name`` = 1-based position in ``order``.

    Spark's range sort puts the rows in order over all partitions. A row's
    position is the number of rows in earlier partitions plus its index in its own.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # The checkpoint keeps partitions and their order the same for every later read.
    stored = df.orderBy(*order).checkpoint()
    pid = F.spark_partition_id()
    indexed = stored.withColumn("_pid", pid).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    )
    counts = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_count"))
    # One row per partition, so this window is small by construction.
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_count").over(running), F.lit(0)).alias("_offset"))
    return indexed.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_offset") + F.col("_local") + 1).drop(
        "_pid", "_local", "_offset"
    )


def rank_within_groups(df: DataFrame, group_col: str, order: list[Column], name: str = "position") -> DataFrame:
    """1-based ``row_number`` within each ``group_col`` value, in ``order``, for few groups of any size.

    A window partitioned by the group would put a whole group in one task, and
    one segment may hold a third of all companies. So each row's position in the
    order (group, then ``order``) is taken, less the rows of all earlier groups.
    """
    positioned = global_positions(df, [F.col(group_col).asc_nulls_first(), *order], "_global")
    starts = bounded_broadcast(
        positioned.groupBy(F.col(group_col).alias("_group")).agg((F.min("_global") - 1).alias("_start"))
    )
    joined = positioned.join(starts, positioned[group_col].eqNullSafe(starts["_group"]))
    return joined.withColumn(name, (F.col("_global") - F.col("_start")).cast("int")).drop("_global", "_group", "_start")
