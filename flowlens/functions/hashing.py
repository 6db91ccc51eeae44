"""Seeded hashes and row identities, for choices that survive repartitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.functions.time import utc_text

NULL_TOKEN = "\\N"


def seeded_md5(purpose: str, seed: int, key: Column) -> Column:
    """Lower-case hex md5 of ``'<purpose>|<seed>|' + key``."""
    return F.md5(F.concat(F.lit(f"{purpose}|{seed}|"), key.cast("string")))


def row_identity(src_ip: Column, dst_ip: Column, minute: Column, label: Column) -> Column:
    """``src|dst|yyyy-MM-dd HH:mm:ss|label``, a NULL part written as ``\\N``."""
    parts = [src_ip, dst_ip, utc_text(minute), label]
    return F.concat_ws("|", *[F.coalesce(p, F.lit(NULL_TOKEN)) for p in parts])
