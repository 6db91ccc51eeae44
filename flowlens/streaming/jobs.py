"""Structured Streaming jobs over a landing folder of flow files.

Files are taken one per trigger, oldest first; the file source remembers
every path it has read, so a re-delivered file name is skipped, and the
checkpoint folder records both the files read and the aggregation state, so a
stop and restart neither loses nor double-counts a file.

The minute rollup uses a one-minute event-time window with a ten-minute
watermark: a flow whose window ends at or before the watermark is dropped,
and a window is appended to the output once the watermark passes its end.
The watermark is declared on the parsed rows before any filter, so every
accepted flow with a readable time advances it.  Without later flows the last
windows would stay open; ``end_landing`` adds a file that closes them.

Since Spark 3.4 a stateful operator filters late rows with the watermark of
the previous micro-batch (so that chained stateful operators agree), which
lags the lateness rule by one file.  These jobs hold a single stateful
operator, so with ``per_file_watermark=True`` (the default) they run in a
session of their own with the single-operator behaviour
(``spark.sql.streaming.statefulOperator.allowMultiple=false``): each file is
then judged against the latest time of all files before it, exactly as the
batch replay in ``flowlens.streaming.replay`` defines.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.functions.numbers import size_ratio
from flowlens.functions.time import parse_flow_time
from flowlens.operators.classifier import fit_scorer
from flowlens.operators.rollup import rollup_measures
from flowlens.schema import ATTACK_LABEL, FLOW_COLUMNS, MEASURES, MODEL_FEATURES
from flowlens.sources.csv_lines import classify_lines
from flowlens.sources.flows import parse_flow_lines
from flowlens.streaming.incremental import merge_flows

LATENESS = "10 minutes"
ALERT_SOURCES = 5
MAX_FILE_AGE = "3650d"
#: The flow identifier of the line that closes all windows.
END_OF_LANDING = "end of landing"
YEAR_0 = -62_200_000_000


def landing_flows(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1,
                  max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    """Streaming accepted flows of a landing folder, with event time.

    A file name counts once for as long as ``max_file_age``, whatever folder it
    lands in again; keep that as long as the flows themselves.
    """
    raw = (spark.readStream.format("text").option("maxFilesPerTrigger", files_per_trigger)
           .option("fileNameOnly", True).option("maxFileAge", max_file_age)
           .load(landing_dir)
           .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")))
    ok = classify_lines(raw).where(F.col("status") == "accepted")
    flows = parse_flow_lines(ok, "line", ["file_name"])
    return flows.withColumn("event_time", parse_flow_time(F.col("timestamp"), "auto"))


def end_landing(spark: SparkSession, landing_dir: str, lateness_minutes: int = 10) -> None:
    """Close the windows of all flows that have landed, by a last file in their folder.

    Its only line stands for a flow just so late that the watermark passes the
    latest minute. Jobs count it nowhere. Later files may still land; their
    flows of closed minutes are dropped as late.
    """
    landed = parse_flow_lines(classify_lines(spark.read.text(landing_dir).withColumnRenamed("value", "line")).where("status = 'accepted'"))
    latest = landed.agg(F.max(F.unix_seconds(parse_flow_time(F.col("timestamp"), "auto")))).first()[0]
    if latest is not None:
        closing = datetime.fromtimestamp(latest + 60 * (lateness_minutes + 1), timezone.utc)
        fields = {"flow_id": END_OF_LANDING, "timestamp": closing.strftime("%d/%m/%Y %H:%M:%S")}
        line = ",".join(fields.get(c, "") for c in FLOW_COLUMNS)
        spark.createDataFrame([(line,)], "line string").coalesce(1).write.mode("append").text(landing_dir)


def _counted(condition: Column | None = None) -> Column:
    """Whether a flow meets a condition and is not the one that closes windows.

    Spark moves tests that don't name the event time below the watermark, which
    must see every flow. No time is before the year 0, so naming it changes nothing.
    """
    real = ~F.col("flow_id").eqNullSafe(END_OF_LANDING)
    return (real if condition is None else real & condition) | (F.unix_seconds("event_time") < YEAR_0)


def _own_session(spark: SparkSession, per_file_watermark: bool) -> SparkSession:
    """A session for one job, so that its settings reach no other query."""
    own = spark.newSession()
    if per_file_watermark:
        own.conf.set("spark.sql.streaming.statefulOperator.allowMultiple", "false")
    return own


def _windowed(flows: DataFrame, keys: list[str], lateness: str) -> DataFrame:
    rows = (flows.withWatermark("event_time", lateness).where(_counted())
            .withColumn("size_ratio", size_ratio(F.col("fwd_pkt_len_mean"), F.col("bwd_pkt_len_mean"))))
    return (rows.groupBy(F.window("event_time", "1 minute").alias("w"), *keys).agg(*rollup_measures())
            .select(*[c for c in ("src_ip", "dst_ip") if c in keys], F.col("w.start").alias("minute"),
                    *[c for c in keys if c == "label"], *MEASURES))


def start_minute_rollup(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint: str,
                        lateness: str = LATENESS, trigger: dict | None = None,
                        per_file_watermark: bool = True) -> StreamingQuery:
    """Append closed (source, destination, minute, label) groups to a Parquet table."""
    spark = _own_session(spark, per_file_watermark)
    agg = _windowed(landing_flows(spark, landing_dir), ["src_ip", "dst_ip", "label"], lateness)
    # the minute is named for the reason that _counted gives
    labelled = agg.where(F.col("label").isNotNull() | (F.unix_seconds("minute") < YEAR_0))
    writer = (labelled.writeStream.outputMode("append").format("parquet")
              .option("path", output_dir).option("checkpointLocation", checkpoint))
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_rollup_maintenance(spark: SparkSession, landing_dir: str, table: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Merge landing files into the stored rollup in ``table``; no flow is too late for it.

    A batch that is retried is merged once (see ``flowlens.streaming.incremental``).
    """
    flows = landing_flows(spark, landing_dir, files_per_trigger=1000).where(~F.col("flow_id").eqNullSafe(END_OF_LANDING))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_flows(batch.withColumn("batch", F.lit(batch_id).cast("long")), table)

    writer = flows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_label_counts(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep running flow counts per label in ``output_dir`` (rewritten each trigger)."""
    flows = landing_flows(spark, landing_dir).where(~F.col("flow_id").eqNullSafe(END_OF_LANDING))
    counts = flows.groupBy("label").agg(F.count(F.lit(1)).alias("n_flows"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(output_dir)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_minute_scoring(spark: SparkSession, landing_dir: str, training: DataFrame, output_dir: str,
                         checkpoint: str, k: int = 10, lateness: str = LATENESS,
                         trigger: dict | None = None, per_file_watermark: bool = True) -> StreamingQuery:
    """Score closed (source, destination, minute) groups as files land.

    ``training`` (rows with ``row_id``, ``label`` and the model features) is
    fitted once; each micro-batch of closed groups is voted on and written to
    ``output_dir/batch=<id>``, replaced if the batch is retried.
    """
    spark = _own_session(spark, per_file_watermark)
    vote = fit_scorer(training.select("row_id", "label", *MODEL_FEATURES), k)
    groups = _windowed(landing_flows(spark, landing_dir), ["src_ip", "dst_ip"], lateness)

    def score(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("group_id", F.concat_ws("|", F.coalesce("src_ip", F.lit("\\N")),
                                                         F.coalesce("dst_ip", F.lit("\\N")),
                                                         F.unix_seconds("minute").cast("string"))).cache()
        ok = F.lit(True)
        for c in MODEL_FEATURES:
            ok = ok & F.col(c).isNotNull()
        if keyed.limit(1).count():
            pred = vote(keyed.where(ok), "group_id")
            out = keyed.join(pred, "group_id", "left").select("src_ip", "dst_ip", "minute", "prediction")
            out.write.mode("overwrite").parquet(os.path.join(output_dir, f"batch={batch_id}"))
        keyed.unpersist()

    writer = (groups.writeStream.outputMode("append").foreachBatch(score)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_attack_alerts(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint: str,
                        min_sources: int = ALERT_SOURCES, lateness: str = LATENESS,
                        trigger: dict | None = None, per_file_watermark: bool = True) -> StreamingQuery:
    """Alert on destination minutes attacked from at least ``min_sources``
    distinct sources, as each minute closes.

    State is kept per (minute, destination, source), so a flooded destination
    is spread over many state keys instead of one growing set.  A minute's
    keys all leave the state in the micro-batch in which the watermark passes
    its end, so each batch counts the distinct sources of the minutes it
    closes exactly.  Alerts of batch ``b`` go to ``output_dir/batch=<b>``,
    replaced if the batch is retried.
    """
    spark = _own_session(spark, per_file_watermark)
    rows = landing_flows(spark, landing_dir).withWatermark("event_time", lateness)
    attack = rows.where(_counted((F.col("label") == ATTACK_LABEL) & F.col("dst_ip").isNotNull() & F.col("src_ip").isNotNull()))
    per_source = (attack.groupBy(F.window("event_time", "1 minute").alias("w"), "dst_ip", "src_ip")
                  .agg(F.count(F.lit(1)).alias("n_flows")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        alerts = (batch.groupBy("dst_ip", F.col("w.start").alias("minute"))
                  .agg(F.count(F.lit(1)).alias("n_sources"), F.sum("n_flows").alias("n_flows"))
                  .where(F.col("n_sources") >= min_sources))
        alerts.write.mode("overwrite").parquet(os.path.join(output_dir, f"batch={batch_id}"))

    writer = (per_source.writeStream.outputMode("append").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(**trigger) if trigger else writer).start()
