"""Repeatable sampling: a fraction of rows, exactly n rows, n rows per group.

All three rank rows by :func:`ledgerline.functions.draws.draw` of their key,
so a seed fixes the choice whatever the partitioning. None of them sorts
the whole table in one task or collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.draws import chance, draw
from ledgerline.operators.keys import assign_dense_keys

_HIST_BITS = 16  # sample_n first counts rows per 1/65536 slice of the draw range


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def sample_fraction(df: DataFrame, key: str | Sequence[str], percent: float, seed: int,
                    where: Column | None = None, tag: str = "sample") -> DataFrame:
    """Keep each row meeting ``where`` independently with probability percent/100.

    A row whose condition is null is never kept. The count is binomial, as in
    ``TABLESAMPLE``-style sampling, not exact.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent {percent} is outside [0, 100]")
    keep = chance(seed, tag, _cols(key), percent / 100.0)
    cond = keep if where is None else (where & keep)
    return df.where(F.coalesce(cond, F.lit(False)))


def sample_n(df: DataFrame, key: str | Sequence[str], n: int, seed: int,
             tag: str = "sample_n") -> DataFrame:
    """Exactly min(n, rows) rows, each subset of that size equally likely.

    Rows are ordered by (draw, key). A histogram of the draw's top bits (at
    most 65,536 counts, collected as scalars) finds the slice that holds the
    n-th row; only rows up to that slice are ranked, with the distributed
    dense ranking of :func:`assign_dense_keys`, so the work beyond one scan
    is proportional to n, and no task sorts the whole table.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    keys = _cols(key)
    if n == 0:
        return df.limit(0)
    drawn = df.withColumn("_draw", draw(seed, tag, keys))
    bucket = F.shiftright(F.col("_draw"), 60 - _HIST_BITS)
    hist = sorted(
        (r[0], r[1]) for r in drawn.groupBy(bucket.alias("b")).count().collect()
    )
    running, cutoff = 0, None
    for b, c in hist:
        running += c
        if running >= n:
            cutoff = b
            break
    if cutoff is None:
        return df
    candidates = drawn.where(bucket <= F.lit(cutoff))
    ranked = assign_dense_keys(candidates, ["_draw"] + keys, key_column="_rank")
    return ranked.where(F.col("_rank") <= F.lit(n)).drop("_rank", "_draw")


def sample_per_group(df: DataFrame, group: str | Sequence[str], key: str | Sequence[str],
                     n: int, seed: int, tag: str = "per_group") -> DataFrame:
    """min(n, group size) rows per group, uniformly without replacement.

    ``row_number() <= n`` over the group lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so a hot group ships at most n
    rows per map task. A null group value is a group of its own.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    keys = _cols(key)
    w = Window.partitionBy(*_cols(group)).orderBy(
        draw(seed, tag, keys).asc(), *[F.col(k).asc_nulls_first() for k in keys]
    )
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") <= n).drop("_pick")
