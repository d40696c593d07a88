"""Reshaping: wide-to-long unpivot, array flattening, N-way key joins, unions."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SchemaError(ValueError):
    """The input does not have the columns a reshaping step needs."""


def year_columns(df: DataFrame, value_pattern: str = r"y(\d{4})", flag_suffix: str = "_flag") -> list[tuple[int, str, str]]:
    """Discover ``(year, value column, flag column)`` triples from the schema.

    Fails when no column looks like a year or when a year column has no flag
    column, so nothing is written from a malformed download.
    """
    found = []
    names = set(df.columns)
    for name in df.columns:
        m = re.fullmatch(value_pattern, name)
        if not m:
            continue
        flag = name + flag_suffix
        if flag not in names:
            raise SchemaError(f"year column {name!r} has no flag column {flag!r}")
        found.append((int(m.group(1)), name, flag))
    if not found:
        raise SchemaError("no year column found")
    return found


def unpivot_years(df: DataFrame, id_cols: list[str], value_pattern: str = r"y(\d{4})",
                  flag_suffix: str = "_flag") -> DataFrame:
    """One row per input row and year column: ``id_cols, year, value, flag``.

    A single Generate over one scan: each row emits an array of
    ``(year, value, flag)`` structs which ``inline`` expands, so the scan is
    not repeated per year and no shuffle happens.
    """
    triples = year_columns(df, value_pattern, flag_suffix)
    entries = F.array(*[
        F.struct(F.lit(year).cast("int").alias("year"),
                 F.col(value).cast("string").alias("value"),
                 F.col(flag).cast("string").alias("flag"))
        for year, value, flag in triples
    ])
    return df.select(*[F.col(c) for c in id_cols], F.inline(entries))


def flatten_time_depth(df: DataFrame, keep: list[str], time_vars: list[str], depth_vars: list[str],
                       time_index: str = "time_index", depth_index: str = "DEPTH", times: Column | None = None) -> DataFrame:
    """Flatten per-file arrays to one row per time index and depth index.

    ``time_vars`` are arrays along time; ``depth_vars`` are arrays along time
    whose elements are arrays along depth. The depth range of a row is the
    longest inner array of the first depth variable; missing elements, short
    inner arrays and NULL arrays give NULL. ``times`` picks the times wanted by
    their ``time_vars``. A time's row carries its own depths only.
    """
    depth_len = F.aggregate(F.transform(F.col(depth_vars[0]), lambda a: F.coalesce(F.size(a), F.lit(0))),
                            F.lit(0), lambda acc, x: F.greatest(acc, x))
    arrays = df.select(*keep, depth_len.alias("_depths"), F.size(time_vars[0]).alias("_times"), *[
        F.coalesce(F.col(v), F.array().cast(df.schema[v].dataType)).alias(v) for v in time_vars + depth_vars])
    rows = arrays.select(*keep, "_depths", "_times", F.posexplode(F.arrays_zip(*time_vars, *depth_vars)).alias(time_index, "_at"))
    rows = rows.where(F.col(time_index) < F.col("_times")).select(
        *keep, "_depths", time_index, *[F.col("_at")[v].alias(v) for v in time_vars + depth_vars])
    if times is not None:
        rows = rows.where(times)
    levels = F.when(F.col("_depths") > 0, F.sequence(F.lit(0), F.col("_depths") - 1))
    return rows.select("*", F.explode(levels).alias(depth_index)).select(
        *keep, *time_vars, *[F.get(F.col(v), F.col(depth_index)).alias(v) for v in depth_vars], time_index, depth_index)


def key_join(frames: list[DataFrame], keys: list[str], how: str = "inner") -> DataFrame:
    """N-way equi-join on the same keys, merging the key columns.

    NULL keys never match. Every join uses the same keys, so Spark shuffles
    each input once by those keys and reuses that partitioning for the
    following joins.
    """
    return reduce(lambda left, right: left.join(right, keys, how), frames)


def union_by_name(frames: list[DataFrame], allow_missing: bool = False) -> DataFrame:
    """UNION ALL matching columns by name; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)
