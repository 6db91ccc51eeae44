"""Attack-traffic analytics: victims, botnet sizes, episodes and time series.

Hot destinations are the norm here (a flooded server receives a large share
of all flows), so every count is computed by grouped aggregates that combine
map-side; distinct sources are de-duplicated on (destination, minute, source)
before they are counted, which spreads a hot destination over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.time import utc_day
from flowlens.operators.projection import project_flows
from flowlens.plans.common import flows
from flowlens.runtime import reuse
from flowlens.schema import ATTACK_LABEL

EPISODE_GAP_SECONDS = 5 * 60


def attack_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows labelled exactly as attack with a destination and a readable minute."""
    p = project_flows(flows(spark, data_dir))
    return p.where((F.col("label") == ATTACK_LABEL) & F.col("dst_ip").isNotNull() & F.col("minute").isNotNull())


def victim_minute_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct attacking sources and attack flows per destination and minute."""
    a = attack_flows(spark, data_dir)
    per_src = a.groupBy("dst_ip", "minute", "src_ip").agg(F.count(F.lit(1)).alias("n"))
    return per_src.groupBy("dst_ip", "minute").agg(
        F.count("src_ip").alias("n_sources"), F.sum("n").alias("n_flows"))


def approx_victim_sources(spark: SparkSession, data_dir: str, log_buckets: int = 12) -> DataFrame:
    """Estimated distinct attacking sources per destination and minute
    (HyperLogLog sketches, which stay small for few sources; the standard error
    is about 1.04 / sqrt(2 ** log_buckets)); flow counts exact."""
    a = attack_flows(spark, data_dir)
    return a.groupBy("dst_ip", "minute").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("src_ip", log_buckets)).cast("long").alias("n_sources_est"),
        F.count(F.lit(1)).alias("n_flows"))


def minute_runs(minutes: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS) -> DataFrame:
    """Add ``start`` to distinct ``(dst_ip, minute)`` rows: the first minute of a run
    in which each minute is at most ``gap_seconds`` after the one before."""
    w = Window.partitionBy("dst_ip").orderBy("minute")
    gap = F.unix_seconds("minute") - F.unix_seconds(F.lag("minute").over(w))
    begins = minutes.withColumn("start", F.when(gap.isNull() | (gap > gap_seconds), F.col("minute")))
    return begins.withColumn("start", F.last("start", True).over(w.rowsBetween(Window.unboundedPreceding, 0)))


def attack_episodes(spark: SparkSession, data_dir: str, gap_seconds: int = EPISODE_GAP_SECONDS) -> DataFrame:
    """Episodes of attack minutes per destination: a new episode starts when
    the next attack minute is more than ``gap_seconds`` after the previous.

    The window runs over distinct (destination, minute) rows, whose number is
    bounded by the capture's length in minutes, not by the flow volume.
    """
    a = attack_flows(spark, data_dir)
    minutes = a.groupBy("dst_ip", "minute").agg(F.count(F.lit(1)).alias("n_flows"))
    episodes = minute_runs(minutes, gap_seconds)
    per_episode = episodes.groupBy("dst_ip", "start").agg(
        (F.max("minute") + F.expr("INTERVAL 1 MINUTE")).alias("end"),
        F.count(F.lit(1)).alias("n_minutes"), F.sum("n_flows").alias("n_flows"))
    sources = (a.where(F.col("src_ip").isNotNull()).select("dst_ip", "minute", "src_ip").distinct()
               .join(episodes.select("dst_ip", "minute", "start"), ["dst_ip", "minute"])
               .select("dst_ip", "start", "src_ip").distinct()
               .groupBy("dst_ip", "start").agg(F.count(F.lit(1)).alias("n_sources")))
    return (per_episode.join(sources, ["dst_ip", "start"], "left")
            .select("dst_ip", "start", "end", "n_minutes", "n_flows",
                    F.coalesce("n_sources", F.lit(0)).cast("long").alias("n_sources")))


def _episode_minutes(episodes: DataFrame) -> DataFrame:
    """``(dst_ip, minute, start)`` for every minute of each episode, quiet ones
    included; no more rows per destination than the capture has minutes."""
    minute = F.expr("INTERVAL 1 MINUTE")
    return episodes.select("dst_ip", "start", F.explode(F.sequence("start", F.col("end") - minute, minute)).alias("minute"))


def attack_source_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attacking source, for blocking: its attack flows, destinations,
    episodes, first and last attack minute, and the other flows a block would
    cut off."""
    p = project_flows(flows(spark, data_dir)).where(F.col("src_ip").isNotNull())
    attack = F.col("label") == ATTACK_LABEL
    sources = p.groupBy("src_ip").agg(
        F.count_if(attack).cast("long").alias("n_attack_flows"),
        F.count_distinct(F.when(attack, F.col("dst_ip"))).alias("n_destinations"),
        F.min(F.when(attack, F.col("minute"))).alias("first_seen"),
        F.max(F.when(attack, F.col("minute"))).alias("last_seen"),
        F.count(F.lit(1)).alias("n_flows")).where("n_attack_flows > 0")
    episodes = (p.where(attack).select("src_ip", "dst_ip", "minute").distinct()
                .join(_episode_minutes(attack_episodes(spark, data_dir)), ["dst_ip", "minute"])
                .select("src_ip", "dst_ip", "start").distinct()
                .groupBy("src_ip").agg(F.count(F.lit(1)).alias("n_episodes")))
    return sources.join(episodes, "src_ip", "left").select(
        "src_ip", "n_attack_flows", "n_destinations", F.coalesce("n_episodes", F.lit(0)).cast("long").alias("n_episodes"),
        "first_seen", "last_seen", (F.col("n_flows") - F.col("n_attack_flows")).alias("n_other_flows"))


def destination_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows per destination and minute against the mean of the hour before,
    silent minutes counting as none: floods show without labels or a model.

    The window runs over one row per destination and minute.
    """
    p = project_flows(flows(spark, data_dir)).where(F.col("dst_ip").isNotNull() & F.col("minute").isNotNull())
    per_source = p.groupBy("dst_ip", "minute", "src_ip").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == ATTACK_LABEL).alias("attack"))
    minutes = per_source.groupBy("dst_ip", "minute").agg(
        F.sum("n").alias("n_flows"), F.count("src_ip").alias("n_sources"), F.sum("attack").cast("long").alias("n_attack"))
    hour_before = Window.partitionBy("dst_ip").orderBy(F.unix_seconds("minute")).rangeBetween(-3600, -1)
    baseline = F.coalesce(F.sum("n_flows").over(hour_before), F.lit(0)) / 60
    return (minutes.withColumn("baseline", baseline)
            .select("dst_ip", "minute", "n_flows", "n_sources", "baseline",
                    (F.col("n_flows") - F.col("baseline")).alias("surge"), "n_attack"))


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows without the attack label from a source that attacked the same
    destination in the same episode: a classifier would learn them as ordinary."""
    p = project_flows(flows(spark, data_dir)).where(F.col("src_ip").isNotNull())
    counts = p.groupBy("dst_ip", "minute", "src_ip", "label").agg(F.count(F.lit(1)).alias("n"))
    inside = (counts.join(_episode_minutes(attack_episodes(spark, data_dir)), ["dst_ip", "minute"])
              .groupBy("dst_ip", F.col("start").alias("episode_start"), "src_ip", "label").agg(F.sum("n").alias("n")))
    inside = reuse(inside)
    attack = F.col("label").eqNullSafe(ATTACK_LABEL)
    pair = ["dst_ip", "episode_start", "src_ip"]
    return (inside.where(~attack).join(inside.where(attack).select(*pair, F.col("n").alias("n_attack")), pair)
            .select(*pair, "label", F.col("n").alias("n_suspect"), "n_attack"))


def blocklist_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the attack and other flows of sources that attacked on an earlier
    day: what a blocklist of known attackers would have stopped and lost."""
    p = project_flows(flows(spark, data_dir)).where(F.col("minute").isNotNull())
    attack = F.count_if(F.col("label") == ATTACK_LABEL).cast("long")
    sent = reuse(p.groupBy(utc_day(F.col("minute")).alias("day"), "src_ip")
                 .agg(attack.alias("n_attack"), (F.count(F.lit(1)) - attack).alias("n_other")))
    first = sent.where((F.col("n_attack") > 0) & F.col("src_ip").isNotNull()).groupBy("src_ip").agg(F.min("day").alias("first"))
    known = F.col("first") < F.col("day")
    days = sent.join(first, "src_ip", "left").groupBy("day").agg(
        F.count_if(F.col("first") == F.col("day")).alias("new"),
        F.sum("n_attack").alias("n_attack"), F.coalesce(F.sum(F.when(known, F.col("n_attack"))), F.lit(0)).alias("n_attack_stopped"),
        F.sum("n_other").alias("n_other"), F.coalesce(F.sum(F.when(known, F.col("n_other"))), F.lit(0)).alias("n_other_lost"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row per day
    blocked = F.coalesce(F.sum("new").over(earlier), F.lit(0)).alias("n_blocked")
    return days.select("day", blocked, "n_attack", "n_attack_stopped", "n_other", "n_other_lost")


def attack_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordinary traffic of each attacked destination: flows per minute and the
    share answered, during the attack and in the quiet minutes of the hour before."""
    episodes = reuse(attack_episodes(spark, data_dir).select("dst_ip", "start", "end"))
    during = _episode_minutes(episodes)
    minute = F.expr("INTERVAL 1 MINUTE")
    hour = F.sequence(F.col("start") - F.expr("INTERVAL 1 HOUR"), F.col("start") - minute, minute)
    quiet = (episodes.select("dst_ip", "start", F.explode(hour).alias("minute"))
             .join(during.select("dst_ip", "minute"), ["dst_ip", "minute"], "left_anti"))
    grid = during.withColumn("attacked", F.lit(True)).unionByName(quiet.withColumn("attacked", F.lit(False)))
    p = project_flows(flows(spark, data_dir)).where(F.col("dst_ip").isNotNull() & F.col("minute").isNotNull())
    ordinary = p.where(~F.col("label").eqNullSafe(ATTACK_LABEL)).groupBy("dst_ip", "minute").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("tot_bwd_pkts") > 0).alias("answered"))
    attacked = F.col("attacked")
    sums = grid.join(ordinary, ["dst_ip", "minute"], "left").groupBy("dst_ip", "start").agg(
        F.count_if(~attacked).cast("long").alias("n_quiet_minutes"), F.count_if(attacked).alias("n_minutes"),
        *[F.coalesce(F.sum(F.when(side, F.col(c))), F.lit(0)).alias(f"{c}_{name}")
          for c in ("n", "answered") for name, side in (("before", ~attacked), ("during", attacked))])
    return episodes.join(sums, ["dst_ip", "start"]).select(
        "dst_ip", "start", "end", "n_quiet_minutes",
        F.try_divide("n_before", "n_quiet_minutes").alias("flows_before"), F.try_divide("n_during", "n_minutes").alias("flows_during"),
        F.try_divide("answered_before", "n_before").alias("answered_before"), F.try_divide("answered_during", "n_during").alias("answered_during"))


def minute_traffic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack and other flows and packets for every minute of the capture,
    zeros included, two rows per minute."""
    p = project_flows(flows(spark, data_dir)).where(F.col("label").isNotNull() & F.col("minute").isNotNull())
    side = F.when(F.col("label") == ATTACK_LABEL, "attack").otherwise("other")
    counts = reuse(p.groupBy("minute", side.alias("side")).agg(
        F.count(F.lit(1)).alias("n_flows"), F.sum("tot_fwd_pkts").alias("fwd_pkts"),
        F.sum("tot_bwd_pkts").alias("bwd_pkts")))
    span = counts.agg(F.min(F.unix_seconds("minute")).alias("lo"), F.max(F.unix_seconds("minute")).alias("hi")).collect()[0]
    if span["lo"] is None:
        return spark.createDataFrame([], "minute timestamp, side string, n_flows bigint, fwd_pkts bigint, bwd_pkts bigint")
    n = (span["hi"] - span["lo"]) // 60 + 1
    grid = (spark.range(0, n)
            .select(F.timestamp_seconds(F.lit(span["lo"]) + F.col("id") * 60).alias("minute"),
                    F.explode(F.array(F.lit("attack"), F.lit("other"))).alias("side")))
    return (grid.join(counts, ["minute", "side"], "left")
            .select("minute", "side",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_flows", "fwd_pkts", "bwd_pkts")]))


def top_attacked_destinations(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` destinations by attack flows (ties by address), with their
    attack minutes and distinct sources."""
    p = project_flows(flows(spark, data_dir)).where((F.col("label") == ATTACK_LABEL) & F.col("dst_ip").isNotNull())
    per_dst = p.groupBy("dst_ip").agg(F.count(F.lit(1)).alias("n_flows"),
                                      F.count_distinct("minute").alias("n_minutes"),
                                      F.count_distinct("src_ip").alias("n_sources"))
    best = per_dst.orderBy(F.col("n_flows").desc(), F.col("dst_ip")).limit(top)
    w = Window.orderBy(F.col("n_flows").desc(), F.col("dst_ip"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "dst_ip", "n_flows", "n_minutes", "n_sources")


def source_fanout_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and minute: flows, distinct destinations, distinct destination
    ports and attack flows, to spot scanning or spreading hosts.

    The two distinct counts are de-duplicated on (source, minute, value) before
    the final count, so a source sending a large share of all flows is spread
    over many tasks.
    """
    p = project_flows(flows(spark, data_dir)).where(F.col("src_ip").isNotNull() & F.col("minute").isNotNull())
    return p.groupBy("src_ip", "minute").agg(
        F.count(F.lit(1)).alias("n_flows"),
        F.count_distinct("dst_ip").alias("n_destinations"),
        F.count_distinct("dst_port").alias("n_dst_ports"),
        F.count_if(F.col("label") == ATTACK_LABEL).cast("long").alias("n_attack_flows"))


def pair_minute_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active minute of each directed host pair with the previous active
    minute and the silent gap before it (NULL for the pair's first minute).

    Steady services show gaps of one minute; bursty traffic shows long gaps.
    The window runs over distinct (source, destination, minute) rows, whose
    number per pair is bounded by the capture's length in minutes.
    """
    p = project_flows(flows(spark, data_dir)).where(
        F.col("src_ip").isNotNull() & F.col("dst_ip").isNotNull() & F.col("minute").isNotNull())
    minutes = p.groupBy("src_ip", "dst_ip", "minute").agg(F.count(F.lit(1)).alias("n_flows"))
    w = Window.partitionBy("src_ip", "dst_ip").orderBy("minute")
    previous = F.lag("minute").over(w)
    return minutes.select(
        "src_ip", "dst_ip", "minute", previous.alias("previous_minute"),
        ((F.unix_seconds("minute") - F.unix_seconds(previous)) / 60).cast("long").alias("gap_minutes"),
        "n_flows")


def attack_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination and UTC hour of day (0-23): labelled flows, attack
    flows, their share, and the attack share of forward packets, to set alert
    thresholds by time of day."""
    p = project_flows(flows(spark, data_dir)).where(
        F.col("dst_ip").isNotNull() & F.col("minute").isNotNull() & F.col("label").isNotNull())
    hour = F.pmod(F.floor(F.unix_seconds("minute") / 3600), F.lit(24)).cast("int")
    attack = F.col("label") == ATTACK_LABEL
    counts = p.groupBy("dst_ip", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_flows"),
        F.count_if(attack).cast("long").alias("n_attack_flows"),
        F.sum("tot_fwd_pkts").alias("fwd_pkts"),
        F.sum(F.when(attack, F.col("tot_fwd_pkts"))).alias("attack_fwd_pkts"))
    return counts.select(
        "dst_ip", "hour", "n_flows", "n_attack_flows",
        (F.col("n_attack_flows") / F.col("n_flows")).alias("attack_share"),
        F.try_divide(F.coalesce("attack_fwd_pkts", F.lit(0)), "fwd_pkts").alias("attack_pkt_share"))
