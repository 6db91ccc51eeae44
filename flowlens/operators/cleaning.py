"""Cleaning steps applied to rollup rows before a model sees them.

The historical job cleans after aggregation and over every column, measures
the model never uses included: one infinite byte rate removes its whole group,
and a group with no backward payload has a NULL size ratio and goes too, which
discards one-way floods.  These operators keep that behaviour and make each
step available on its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.numbers import is_finite
from flowlens.schema import IDENTIFIERS, MEASURES


def float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def replace_infinite(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Turn +Infinity and -Infinity into NaN in the floating-point ``cols``
    (default: every floating-point column).  Everything else is unchanged."""
    targets = set(float_columns(df) if cols is None else cols)
    inf = F.lit(float("inf"))
    return df.select(*[
        (F.when(F.abs(F.col(c)) == inf, F.lit(float("nan"))).otherwise(F.col(c)).alias(c)
         if c in targets else F.col(c))
        for c in df.columns
    ])


def drop_incomplete(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows holding a NULL in any of ``cols`` (default: all) or a NaN in a
    floating-point one.  Infinities pass this step."""
    cols = df.columns if cols is None else cols
    floats = set(float_columns(df))
    conds = [F.col(c).isNotNull() for c in cols]
    conds += [~F.isnan(F.col(c)) for c in cols if c in floats]
    return df.where(_all(conds))


def finite_rows(df: DataFrame, cols: list[str], keep_infinite: bool = False) -> Column:
    """Predicate: every column in ``cols`` present, not NaN and (unless
    ``keep_infinite``) not infinite."""
    floats = set(float_columns(df))
    conds = []
    for c in cols:
        if c in floats:
            conds.append(F.col(c).isNotNull() & ~F.isnan(F.col(c)) if keep_infinite else is_finite(F.col(c)))
        else:
            conds.append(F.col(c).isNotNull())
    return _all(conds)


def drop_identifiers(df: DataFrame) -> DataFrame:
    """Remove the source, destination and minute.  Duplicate rows stay."""
    return df.drop(*IDENTIFIERS)


def clean_features(df: DataFrame, keep_infinite: bool = False) -> DataFrame:
    """Cleaning without balancing: identifiers go first, so a NULL key never
    removes a row; then rows whose label or any measure is missing, NaN or
    (unless ``keep_infinite``) infinite are dropped."""
    rest = drop_identifiers(df)
    return rest.where(finite_rows(rest, ["label"] + MEASURES, keep_infinite))
