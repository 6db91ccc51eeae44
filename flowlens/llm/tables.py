"""Storing intermediate rows and joining small tables, shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.runtime import cut_lineage

#: Numbers that may be broadcast: some 40 MB in memory.
BROADCAST_NUMBERS = 1_000_000


def stored(df: DataFrame) -> DataFrame:
    """Write rows that several later steps read to the shared checkpoint folder."""
    return cut_lineage(df)


def broadcast_if_small(narrow: DataFrame, numbers: str = "1") -> DataFrame:
    """Mark a table of numbers for broadcast after measuring it.

    ``numbers`` is an expression for how many a row holds. A larger table comes
    back unmarked and the join shuffles; the joined rows are the same.
    """
    held = narrow.agg(F.sum(F.expr(numbers))).first()[0] or 0
    return F.broadcast(narrow) if held <= BROADCAST_NUMBERS else narrow
