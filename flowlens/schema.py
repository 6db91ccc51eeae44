"""Column names, types and groupings of the flow data model.

Flow files carry 85 positional columns and no header. Names are the sensor's
column titles, lower-cased, with every run of other characters turned into
``_`` (``Flow Byts/s`` becomes ``flow_byts_s``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 flow columns, in file order.
FLOW_COLUMNS = [
    "unnamed_0", "flow_id", "src_ip", "src_port", "dst_ip", "dst_port", "protocol",
    "timestamp", "flow_duration", "tot_fwd_pkts", "tot_bwd_pkts", "totlen_fwd_pkts",
    "totlen_bwd_pkts", "fwd_pkt_len_max", "fwd_pkt_len_min", "fwd_pkt_len_mean",
    "fwd_pkt_len_std", "bwd_pkt_len_max", "bwd_pkt_len_min", "bwd_pkt_len_mean",
    "bwd_pkt_len_std", "flow_byts_s", "flow_pkts_s", "flow_iat_mean", "flow_iat_std",
    "flow_iat_max", "flow_iat_min", "fwd_iat_tot", "fwd_iat_mean", "fwd_iat_std",
    "fwd_iat_max", "fwd_iat_min", "bwd_iat_tot", "bwd_iat_mean", "bwd_iat_std",
    "bwd_iat_max", "bwd_iat_min", "fwd_psh_flags", "bwd_psh_flags", "fwd_urg_flags",
    "bwd_urg_flags", "fwd_header_len", "bwd_header_len", "fwd_pkts_s", "bwd_pkts_s",
    "pkt_len_min", "pkt_len_max", "pkt_len_mean", "pkt_len_std", "pkt_len_var",
    "fin_flag_cnt", "syn_flag_cnt", "rst_flag_cnt", "psh_flag_cnt", "ack_flag_cnt",
    "urg_flag_cnt", "cwe_flag_count", "ece_flag_cnt", "down_up_ratio", "pkt_size_avg",
    "fwd_seg_size_avg", "bwd_seg_size_avg", "fwd_byts_b_avg", "fwd_pkts_b_avg",
    "fwd_blk_rate_avg", "bwd_byts_b_avg", "bwd_pkts_b_avg", "bwd_blk_rate_avg",
    "subflow_fwd_pkts", "subflow_fwd_byts", "subflow_bwd_pkts", "subflow_bwd_byts",
    "init_fwd_win_byts", "init_bwd_win_byts", "fwd_act_data_pkts", "fwd_seg_size_min",
    "active_mean", "active_std", "active_max", "active_min", "idle_mean", "idle_std",
    "idle_max", "idle_min", "label",
]

# Columns typed at read time; every other flow column stays text.  The sensor
# writes these four as integers (widened to 64 bits so large durations survive)
# and these three as floating point.
LONG_COLUMNS = ("dst_port", "flow_duration", "tot_fwd_pkts", "tot_bwd_pkts")
DOUBLE_COLUMNS = ("flow_byts_s", "pkt_size_avg", "idle_mean")


def _flow_type(name: str) -> T.DataType:
    if name in LONG_COLUMNS:
        return T.LongType()
    if name in DOUBLE_COLUMNS:
        return T.DoubleType()
    return T.StringType()


FLOW_SCHEMA = T.StructType([T.StructField(c, _flow_type(c), True) for c in FLOW_COLUMNS])

# Flow columns that name something rather than measure it.
NOT_NUMERIC = ["unnamed_0", "flow_id", "src_ip", "src_port", "dst_ip", "dst_port", "protocol", "timestamp", "label"]

# The label value that marks flood traffic; compared as exact text.
ATTACK_LABEL = "ddos"

# Grouping keys of the per-minute host-pair rollup.
ROLLUP_KEYS = ["src_ip", "dst_ip", "minute", "label"]
IDENTIFIERS = ["src_ip", "dst_ip", "minute"]

# The nine rollup measures, in output order.
MEASURES = [
    "duration_sum", "duration_avg", "fwd_pkts_sum", "bwd_pkts_sum", "idle_sum",
    "byte_rate_sum", "byte_rate_avg", "size_ratio_avg", "flow_count",
]
FLOAT_MEASURES = ["duration_avg", "idle_sum", "byte_rate_sum", "byte_rate_avg", "size_ratio_avg"]

# Features of the ten-neighbour detector, in order.
MODEL_FEATURES = ["fwd_pkts_sum", "bwd_pkts_sum", "duration_sum", "flow_count"]

# Columns of a delivered per-minute summary row (second sensor).
SUMMARY_COLUMNS = ["rollup_id"] + ROLLUP_KEYS + MEASURES + ["delivered_at"]

# Columns of the projected flow table.
PROJECTED_COLUMNS = [
    "flow_id", "src_ip", "dst_ip", "dst_port", "minute", "flow_duration", "pkt_size_avg",
    "label", "tot_fwd_pkts", "tot_bwd_pkts", "idle_mean", "flow_byts_s", "size_ratio",
    "fwd_header_len", "bwd_header_len",
]
