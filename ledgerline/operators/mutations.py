"""Keyed inserts, updates and deletes on immutable DataFrames.

Parquet has no DML, so each operator returns the new version of the table
as a DataFrame; the caller writes it to a new location. Updates are single
projections in which every assignment reads the old row; keyed updates and
deletes are joins on the key, with the key set made distinct first so that
repeated keys never multiply rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.timeutil import ntz
from ledgerline.sources.sinks import materialized, run_folder


class DuplicateUpdateKey(ValueError):
    """An update set holds two different updates for one key."""


def update_where(df: DataFrame, where: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Rewrite columns of rows meeting ``where``; every assignment sees the old row.

    A null condition means no match. All new values are computed in the same
    projection, so one assignment never sees another's result.
    """
    hit = F.coalesce(where, F.lit(False))
    unknown = set(assignments) - set(df.columns)
    if unknown:
        raise ValueError(f"unknown columns {sorted(unknown)}")
    cols = []
    for f in df.schema.fields:
        if f.name in assignments:
            cols.append(F.when(hit, assignments[f.name].cast(f.dataType))
                        .otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def update_from(df: DataFrame, updates: DataFrame, key: str, columns: Sequence[str],
                as_of: dt.datetime | None = None, stamp: str = "modified_date",
                check_unique: bool = True) -> DataFrame:
    """Overwrite ``columns`` of rows that have a matching update, even with null.

    A left join with a match marker (not ``coalesce``) lets an update set a
    value to null. Update keys absent from ``df`` are ignored. Two different
    updates for one key raise :class:`DuplicateUpdateKey`.
    """
    upd = updates.select(key, *columns).where(F.col(key).isNotNull()).dropDuplicates()
    if check_unique:
        dup = upd.groupBy(key).count().where(F.col("count") > 1)
        if not dup.isEmpty():
            raise DuplicateUpdateKey(f"the update set holds different updates for one {key}")
    renamed = upd.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn(
        "_matched", F.lit(True))
    joined = df.join(renamed, key, "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    out = []
    for f in df.schema.fields:
        if f.name in columns:
            out.append(F.when(matched, F.col(f"_new_{f.name}").cast(f.dataType))
                       .otherwise(F.col(f.name)).alias(f.name))
        elif as_of is not None and f.name == stamp:
            out.append(F.when(matched, ntz(as_of)).otherwise(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return joined.select(*out)


def fixed_key_set(keys: DataFrame, key: str) -> DataFrame:
    """A distinct, non-null key set written once, so every table sees the same keys."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return materialized(distinct, run_folder(keys.sparkSession, "key_set"))


def delete_cascade(parent: DataFrame, children: Mapping[str, DataFrame], key: str,
                   keys: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove parents whose key is in ``keys`` and every child row referring to them.

    The key set is fixed once and each table loses its rows with one
    anti-join against it; children are cut first in the sense that no child
    survives whose parent was removed.
    """
    fixed = fixed_key_set(keys, key)
    kept_children = {name: child.join(fixed, key, "left_anti") for name, child in children.items()}
    return parent.join(fixed, key, "left_anti"), kept_children


def append_rows(target: DataFrame, rows: DataFrame, defaults: Mapping[str, object],
                as_of: dt.datetime | None = None, stamp: str = "modified_date") -> DataFrame:
    """``target`` followed by ``rows``, missing columns filled with defaults or null.

    Supplied values, nulls included, are kept; the stamp column takes
    ``as_of`` whatever was supplied.
    """
    cols = []
    for f in target.schema.fields:
        if as_of is not None and f.name == stamp:
            cols.append(ntz(as_of).cast(f.dataType).alias(f.name))
        elif f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(F.lit(defaults[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return target.unionByName(rows.select(*cols))
