"""Repeatable random draws as plain Spark column expressions.

Every random decision in the library goes through :func:`draw`: the first
15 hex digits of ``md5(seed | tag | keys...)`` read as a non-negative 60-bit
long. The value depends only on the seed, a tag naming the decision and the
row's own key values, so the same seed picks the same rows whatever the
partitioning, the row order or the number of executors, and a retried task
draws the same numbers. Different tags give independent decisions for one
row. The expression stays inside whole-stage code generation (no Python UDF)
and any SQL engine with ``md5`` can reproduce it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**60: draws lie in [0, DRAW_RANGE).
DRAW_RANGE = 1 << 60


def _as_columns(keys: str | Column | Sequence[str | Column]) -> list[Column]:
    if isinstance(keys, (str, Column)):
        keys = [keys]
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def draw(seed: int, tag: str, keys: str | Column | Sequence[str | Column]) -> Column:
    """A uniform 60-bit non-negative long, fixed by seed, tag and key values."""
    parts = [F.lit(str(seed)), F.lit(tag)] + [
        F.coalesce(c.cast("string"), F.lit("\u0000null")) for c in _as_columns(keys)
    ]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def uniform_int(seed: int, tag: str, keys, lo: int, hi: int) -> Column:
    """A uniform integer in [lo, hi], both ends included."""
    if hi < lo:
        raise ValueError(f"empty range [{lo}, {hi}]")
    return (F.lit(lo) + (draw(seed, tag, keys) % F.lit(hi - lo + 1))).cast("bigint")


def chance(seed: int, tag: str, keys, probability: float) -> Column:
    """True with the given probability, decided per row.

    The draw is compared with ``probability * 2**60`` so any probability, not
    only whole percents, is honoured.
    """
    if not 0.0 <= probability <= 1.0:
        raise ValueError(f"probability {probability} is outside [0, 1]")
    threshold = int(round(probability * DRAW_RANGE))
    return draw(seed, tag, keys) < F.lit(threshold)


def pick_literal(seed: int, tag: str, keys, values: Sequence[str]) -> Column:
    """One of a short literal list, uniformly, per row."""
    if not values:
        raise ValueError(f"cannot pick from an empty list for {tag!r}")
    arr = F.array(*[F.lit(v) for v in values])
    idx = (draw(seed, tag, keys) % F.lit(len(values))).cast("int") + F.lit(1)
    return F.element_at(arr, idx)


def padded_digits(seed: int, tag: str, keys, width: int) -> Column:
    """``width`` uniform decimal digits as zero-padded text."""
    return F.lpad(
        (draw(seed, tag, keys) % F.lit(10**width)).cast("string"), width, "0"
    )
