"""Projection of raw flows to the columns the minute rollup works from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.numbers import size_ratio
from flowlens.functions.time import minute_bucket, parse_flow_time
from flowlens.schema import ATTACK_LABEL


def project_flows(flows: DataFrame, clock: str = "auto") -> DataFrame:
    """Keep 13 flow columns and derive ``minute`` and ``size_ratio``.

    ``minute`` is the flow's start time (read with ``clock``) truncated to its
    minute; ``size_ratio`` divides the mean forward by the mean backward packet
    length.  One row per input row; repeated rows are kept.
    """
    return flows.select(
        "flow_id", "src_ip", "dst_ip", "dst_port",
        minute_bucket(parse_flow_time(F.col("timestamp"), clock)).alias("minute"),
        "flow_duration", "pkt_size_avg", "label", "tot_fwd_pkts", "tot_bwd_pkts",
        "idle_mean", "flow_byts_s",
        size_ratio(F.col("fwd_pkt_len_mean"), F.col("bwd_pkt_len_mean")).alias("size_ratio"),
        "fwd_header_len", "bwd_header_len",
    )


def is_attack(label_col: str = "label", attack: str = ATTACK_LABEL):
    """True when the label is exactly the attack text; NULL labels give NULL."""
    return F.col(label_col) == F.lit(attack)


def split_by_label(df: DataFrame, attack: str = ATTACK_LABEL) -> tuple[DataFrame, DataFrame]:
    """The attack side (label exactly ``attack``) and the other side (any other
    non-NULL label).  Flows with a NULL label fall on neither side."""
    return df.where(is_attack(attack=attack)), df.where(~is_attack(attack=attack))


def labelled(df: DataFrame) -> DataFrame:
    """Rows whose label is present."""
    return df.where(F.col("label").isNotNull())
