"""Feature vectors, finiteness checks and scalers fitted on training rows.

Scalers follow the definitions of the classic in-memory toolkits rather than
Spark ML's: standardising centres and divides by the population deviation,
min-max scaling does not clip rows outside the training range, and a zero
spread counts as 1 in both, so a constant training column maps to 0.
Statistics come from one aggregate over training rows (one small row reaches
the driver) and are applied as literals, so scoring stays a narrow projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.numbers import is_nan


def assemble_features(df: DataFrame, cols: list[str | Column], out: str = "features") -> DataFrame:
    """Pack numeric columns or expressions, in order, into one ``array<double>`` column."""
    return df.withColumn(out, F.array(*[(F.col(c) if isinstance(c, str) else c).cast("double") for c in cols]))


def _floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def validate_features(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per feature, in order: NULL, NaN and infinite counts."""
    aggs = []
    for c in cols:
        x = F.col(c)
        aggs.append(F.count_if(x.isNull()).cast("long").alias(f"{c}__null"))
        if _floating(df, c):
            aggs.append(F.count_if(is_nan(x)).cast("long").alias(f"{c}__nan"))
            aggs.append(F.count_if(F.abs(x) == F.lit(float("inf"))).cast("long").alias(f"{c}__inf"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{c}__nan"))
            aggs.append(F.lit(0).cast("long").alias(f"{c}__inf"))
    wide = df.agg(*aggs)
    rows = ", ".join(f"'{c}', {i}, `{c}__null`, `{c}__nan`, `{c}__inf`" for i, c in enumerate(cols))
    return (wide.selectExpr(f"stack({len(cols)}, {rows}) as (feature, _pos, n_null, n_nan, n_infinite)")
            .select("feature", *[F.col(c).cast("long").alias(c) for c in ("n_null", "n_nan", "n_infinite")]))


def require_finite(df: DataFrame, cols: list[str]) -> None:
    """Raise ``ValueError`` when any feature value is NULL, NaN or infinite."""
    bad = [r for r in validate_features(df, cols).collect()
           if r["n_null"] or r["n_nan"] or r["n_infinite"]]
    if bad:
        detail = ", ".join(f"{r['feature']} (null {r['n_null']}, nan {r['n_nan']}, inf {r['n_infinite']})"
                           for r in bad)
        raise ValueError(f"model features are not finite: {detail}")


def _scaled(df: DataFrame, cols: list[str], params: list[tuple[float, float]], out: str) -> DataFrame:
    parts: list[Column] = [
        (F.col(c).cast("double") - F.lit(centre)) / F.lit(spread) for c, (centre, spread) in zip(cols, params)
    ]
    return assemble_features(df, parts, out)


def standard_params(train: DataFrame, cols: list[str]) -> list[tuple[float, float]]:
    """(mean, population deviation, 0 counted as 1) per feature, from ``train``."""
    row = train.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                    *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).collect()[0]
    out = []
    for i in range(len(cols)):
        m, s = row[f"m{i}"], row[f"s{i}"]
        if m is None:
            raise ValueError("no training rows to fit the scaler on")
        out.append((float(m), float(s) if s else 1.0))
    return out


def minmax_params(train: DataFrame, cols: list[str]) -> list[tuple[float, float]]:
    """(min, max - min, 0 counted as 1) per feature, from ``train``."""
    row = train.agg(*[F.min(c).alias(f"a{i}") for i, c in enumerate(cols)],
                    *[F.max(c).alias(f"b{i}") for i, c in enumerate(cols)]).collect()[0]
    out = []
    for i in range(len(cols)):
        lo, hi = row[f"a{i}"], row[f"b{i}"]
        if lo is None:
            raise ValueError("no training rows to fit the scaler on")
        spread = float(hi) - float(lo)
        out.append((float(lo), spread if spread != 0 else 1.0))
    return out


def standard_scale(train: DataFrame, df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Add ``out`` = (x - mean) / population deviation, fitted on ``train``."""
    return _scaled(df, cols, standard_params(train, cols), out)


def minmax_scale(train: DataFrame, df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Add ``out`` = (x - min) / (max - min), fitted on ``train``; no clipping."""
    return _scaled(df, cols, minmax_params(train, cols), out)


def apply_params(df: DataFrame, cols: list[str], params: list[tuple[float, float]],
                 out: str = "features") -> DataFrame:
    """Scale ``cols`` with already fitted (centre, spread) pairs."""
    return _scaled(df, cols, params, out)
