"""Seeded, partition-independent choice of rows: caps, balancing and splits.

Rows are ordered by a seeded md5 of a stable identity, ties by the identity.
To keep the first ``n`` rows without funnelling them through one task, the
n-th key is found first and the choice becomes a plain filter:

1. count rows per 4-hex-digit hash prefix (at most 65,536 small rows reach
   the driver) and find the prefix in which the n-th row falls;
2. while that prefix still holds more than ``SLICE_ROWS`` rows, count its
   rows per next 4 hex digits and narrow to the sub-prefix holding the n-th
   row (each level divides the slice by about 65,536);
3. inside the final slice, take an ordered limit and keep only its last key,
   computed on executors, so one row reaches the driver;
4. keep rows whose (hash, identity) is at or below the boundary.

The result is the same for any partitioning of the input.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.hashing import row_identity, seeded_md5
from flowlens.operators.cleaning import finite_rows
from flowlens.runtime import cut_lineage
from flowlens.schema import ATTACK_LABEL, MEASURES, ROLLUP_KEYS

PREFIX_DIGITS = 4
SLICE_ROWS = 200_000


@dataclass(frozen=True)
class Boundary:
    """The last chosen (hash, identity) key of one group, or a group size."""
    hash: str | None
    ident: object
    total: int


def _prefix_counts(df: DataFrame, where: Column, group: Column, digits: int) -> dict:
    """Rows per (group value, hash prefix of ``digits`` hex digits)."""
    prefix = F.substring(F.col("_bh"), 1, digits)
    out: dict = {}
    for r in df.where(where).groupBy(group.alias("_g"), prefix.alias("_p")).count().collect():
        out.setdefault(r["_g"], []).append((r["_p"], r["count"]))
    return out


def _locate(buckets: list, n: int, descending: bool) -> tuple:
    """The bucket holding the n-th row in order: (prefix, rows before it, size)."""
    seen = 0
    for p, c in sorted(buckets, reverse=descending):
        if seen + c >= n:
            return p, seen, c
        seen += c
    raise ValueError("n exceeds the rows counted")


def _boundaries(df: DataFrame, group: Column, hash_col: str, ident_col: str,
                wanted: dict, descending: bool) -> dict:
    """Per group value g, the key of the ``wanted[g]``-th row in hash order.

    ``wanted`` maps group values to row counts; groups whose count reaches or
    exceeds their size get no boundary (every row is kept).
    """
    hashed = df.withColumn("_bh", F.col(hash_col))
    by_group = _prefix_counts(hashed, F.lit(True), group, PREFIX_DIGITS)
    out = {}
    for g, n in wanted.items():
        buckets = by_group.get(g, [])
        total = sum(c for _, c in buckets)
        if n >= total:
            out[g] = Boundary(None, None, total)
            continue
        in_group = group == F.lit(g)
        p, seen, size = _locate(buckets, n, descending)
        digits = PREFIX_DIGITS
        while size > SLICE_ROWS and digits < 32:
            digits = min(32, digits + PREFIX_DIGITS)
            inner = _prefix_counts(hashed, in_group & F.col("_bh").startswith(p), F.lit(0), digits)[0]
            p, before, size = _locate(inner, n - seen, descending)
            seen += before
        order = [F.col(hash_col), F.col(ident_col)]
        if descending:
            order = [o.desc() for o in order]
        inside = (hashed.where(in_group & F.col("_bh").startswith(p))
                  .orderBy(*order).limit(n - seen))
        key = F.struct(F.col(hash_col).alias("h"), F.col(ident_col).alias("i"))
        last = inside.agg((F.min(key) if descending else F.max(key)).alias("k")).collect()[0]["k"]
        out[g] = Boundary(last["h"], last["i"], total)
    return out


def _within(hash_col: str, ident_col: str, b: Boundary, descending: bool) -> Column:
    if b.hash is None:
        return F.lit(True)
    h, i = F.col(hash_col), F.col(ident_col)
    if descending:
        return (h > F.lit(b.hash)) | ((h == F.lit(b.hash)) & (i >= F.lit(b.ident)))
    return (h < F.lit(b.hash)) | ((h == F.lit(b.hash)) & (i <= F.lit(b.ident)))


def first_by_hash(df: DataFrame, n: int, hash_col: str, ident_col: str,
                  descending: bool = False) -> DataFrame:
    """The ``n`` rows first in (hash, identity) order (all rows when fewer)."""
    if n < 0:
        raise ValueError("n must not be negative")
    if n == 0:
        return df.limit(0)
    b = _boundaries(df, F.lit(0), hash_col, ident_col, {0: n}, descending)[0]
    return df.where(_within(hash_col, ident_col, b, descending))


def cap_rows(df: DataFrame, n: int, ident_col: str, seed: int = 42) -> DataFrame:
    """Keep ``n`` rows chosen by ``md5('balance|<seed>|' + identity)``, ties by
    the identity.  The same rows come back under any partitioning."""
    hashed = df.withColumn("_h", seeded_md5("balance", seed, F.col(ident_col)))
    return first_by_hash(hashed, n, "_h", ident_col).drop("_h")


def with_row_id(rollup: DataFrame) -> DataFrame:
    """Add ``row_id`` = ``src|dst|yyyy-MM-dd HH:mm:ss|label`` (NULL as ``\\N``)."""
    return rollup.withColumn("row_id", row_identity(*[F.col(k) for k in ROLLUP_KEYS]))


def clean_rollup_rows(rollup: DataFrame) -> DataFrame:
    """Rollup rows with a label, whose four keys and nine measures are all
    present, not NaN and not infinite."""
    return rollup.where(F.col("label").isNotNull() & finite_rows(rollup, ROLLUP_KEYS + MEASURES))


def side_of(label: Column, attack: str = ATTACK_LABEL) -> Column:
    return F.when(label == F.lit(attack), F.lit("attack")).otherwise(F.lit("other"))


def class_counts(clean: DataFrame, attack: str = ATTACK_LABEL) -> DataFrame:
    """One row ``(n_attack, n_other)`` over already-clean rows."""
    is_attack = F.col("label") == F.lit(attack)
    return clean.agg(F.count_if(is_attack).cast("long").alias("n_attack"),
                     F.count_if(~is_attack).cast("long").alias("n_other"))


def balance_classes(rollup: DataFrame, count: int | None = None, attack: str = ATTACK_LABEL,
                    seed: int = 42) -> DataFrame:
    """Clean rollup rows and undersample attack and other traffic to equal sizes.

    ``n = min(count, attack survivors, other survivors)`` (``count=None``: no
    cap); from each side the ``n`` rows with the smallest
    ``md5('balance|<seed>|' + row_id)`` are kept, ties by ``row_id``.  An empty
    side gives no rows.  Output: ``row_id``, ``label`` and the nine measures.
    """
    if count is not None and count < 0:
        raise ValueError("count must not be negative")
    clean = clean_rollup_rows(with_row_id(rollup))
    staged = cut_lineage(clean.select(
        "row_id", "label", *MEASURES,
        side_of(F.col("label"), attack).alias("_side"),
        seeded_md5("balance", seed, F.col("row_id")).alias("_h")))
    sizes = {r["_side"]: r["n"] for r in staged.groupBy("_side").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = min(sizes.get("attack", 0), sizes.get("other", 0))
    if count is not None:
        n = min(n, count)
    if n == 0:
        return staged.limit(0).select("row_id", "label", *MEASURES)
    bounds = _boundaries(staged, F.col("_side"), "_h", "row_id", {"attack": n, "other": n}, False)
    keep = (F.when(F.col("_side") == "attack", _within("_h", "row_id", bounds["attack"], False))
            .otherwise(_within("_h", "row_id", bounds["other"], False)))
    return staged.where(keep).select("row_id", "label", *MEASURES)


def split_train_test(df: DataFrame, test_fraction: float = 0.25, seed: int = 42,
                     exact: bool = False, ident_col: str = "row_id") -> DataFrame:
    """Add ``is_train`` from ``md5('split|<seed>|' + identity)``.

    Default: a row trains when its hash falls in the lowest ``1 - test_fraction``
    of the hash range (for 0.25: first hex digit 0 to b), independent of the
    other rows.  ``exact=True``: the ``ceil(n * test_fraction)`` rows with the
    highest (hash, identity) are test rows and the rest train.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError("test_fraction must lie in [0, 1]")
    h = seeded_md5("split", seed, F.col(ident_col))
    if not exact:
        cut = int(math.floor((1 - test_fraction) * 16 ** 8))
        threshold = "g" if cut >= 16 ** 8 else f"{cut:08x}"
        return df.withColumn("is_train", h < F.lit(threshold))
    hashed = df.withColumn("_h", h)
    n_total = hashed.count()
    m = int(math.ceil(n_total * test_fraction - 1e-12))
    if m == 0:
        return hashed.drop("_h").withColumn("is_train", F.lit(True))
    b = _boundaries(hashed, F.lit(0), "_h", ident_col, {0: m}, True)[0]
    return hashed.withColumn("is_train", ~_within("_h", ident_col, b, True)).drop("_h")


def fold_of(ident: Column, folds: int = 5, seed: int = 42) -> Column:
    """Fold number: first 8 hex digits of ``md5('fold|<seed>|' + identity)``,
    read as an unsigned number, modulo ``folds``."""
    h = seeded_md5("fold", seed, ident)
    return (F.conv(F.substring(h, 1, 8), 16, 10).cast("long") % folds).cast("int")
