"""Reshaping between the long tables the library works on and wide exports.

Wide tables appear only at the edges (raw sheets and model exports). Inside
the library everything is long, so a new fuel or month is a new row and
whole-stage code generation is not cut short by very wide rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritgrid import schemas


def to_long(df: DataFrame, ids: list[str], values: list[str], key: str, value: str) -> DataFrame:
    """Turn the ``values`` columns into (key, value) rows, keeping nulls."""
    return df.unpivot(ids, values, key, value)


def to_wide(
    df: DataFrame,
    ids: list[str],
    key: str,
    value: str,
    keys: list,
    names: list[str] | None = None,
    fill: float | None = None,
) -> DataFrame:
    """Turn the values of ``key`` into columns, one per entry of ``keys``.

    The key list is given, so Spark needs no extra pass to discover it and the
    output schema is stable. A key that occurs twice for the same ids raises
    an error instead of silently picking one value. Absent cells are null, or
    ``fill`` when given (null cells are filled too).
    """
    cells = df.groupBy(*ids, key).agg(F.count(F.lit(1)).alias("_n"), F.first(value).alias("_v"))
    checked = cells.withColumn(
        "_v",
        F.when(F.col("_n") > 1, F.raise_error(F.lit(f"duplicate {key} in wide export"))).otherwise(
            F.col("_v")
        ),
    )
    wide = checked.groupBy(*ids).pivot(key, keys).agg(F.first("_v"))
    names = names or [str(k) for k in keys]
    out_cols: list[Column] = [F.col(c) for c in ids]
    for k, name in zip(keys, names):
        c = F.col(f"`{k}`").cast("double")
        if fill is not None:
            c = F.coalesce(c, F.lit(float(fill)))
        out_cols.append(c.alias(name))
    return wide.select(*out_cols)


def periods(n: int = schemas.N_PERIODS) -> Column:
    """Array column of the model periods 1..n."""
    return F.sequence(F.lit(1), F.lit(n))


def period_grid(keys: DataFrame, n: int = schemas.N_PERIODS) -> DataFrame:
    """Every row of ``keys`` once per period 1..n (a narrow explode, no join)."""
    return keys.select("*", F.explode(periods(n)).alias("period"))


def densify(dims: list[DataFrame], facts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per combination of the dimension tables, with ``value`` or 0.

    The dimensions are model dimensions (countries, fuels, periods), whose
    size is set by the model, never by the volume of readings; adaptive
    execution broadcasts each into the product when its measured size is
    under the broadcast threshold, and the facts join on the keys.
    """
    grid = dims[0]
    for d in dims[1:]:
        grid = grid.crossJoin(d)
    values = facts.select(*keys, F.col(value).alias("_v"))
    return grid.join(values, keys, "left").select(
        *[c for c in grid.columns], F.coalesce("_v", F.lit(0.0)).alias(value)
    )
