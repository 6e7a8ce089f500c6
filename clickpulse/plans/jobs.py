"""The click jobs, run over the stored tables.

Streaming jobs read the stored topic (``click_messages.parquet``, a file or a folder of
files) as a file stream with the message schema, drain it with an available-now trigger,
and return what they left in their serving tables. Those whose result depends on the
triggers replay it minute by minute. Every run writes into a fresh
folder under the session's shared checkpoint folder: its checkpoints, serving
tables and quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.files import is_folder
from clickpulse.operators import clicks, counters, series
from clickpulse.plans import offsets
from clickpulse.schemas import COUNTER_ROW
from clickpulse.session import CHECKPOINT_FILES, MEMORY_STATE_STORE, ensure_utc, new_run_dir, settings
from clickpulse.sinks import serving as store
from clickpulse.sinks import topic as topic_sink
from clickpulse.sources.landed import read_landed_lines
from clickpulse.sources.replay import MINUTE, minute_stream, stage_by_minute, staged_minutes
from clickpulse.sources.tables import read_table, table_path
from clickpulse.sources.topic import read_topic_stream
from clickpulse.streaming import app, enriched, live_counts
from clickpulse.streaming import counters as counter_job

DRAIN = {"availableNow": True}


def stored_topic_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored topic as a message stream."""
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    path = table_path(tables_dir, "click_messages")
    if not is_folder(spark, path):
        # A file stream watches a folder; a single file is picked out of its own.
        path, options["pathGlobFilter"] = tables_dir, "click_messages.parquet"
    return read_topic_stream(spark, format="parquet", path=path, options=options)


def click_counters_job(spark: SparkSession, tables_dir: str, on_error: str = "drop") -> DataFrame:
    """Drain the topic through the counter job; the eight counters it leaves, as long rows."""
    ensure_utc(spark)
    run = new_run_dir(spark, "click_counters")
    query = counter_job.start_counter_job(
        stored_topic_stream(spark, tables_dir), f"{run}/tables", f"{run}/checkpoint", on_error, DRAIN
    )
    query.awaitTermination()
    return store.read_counters(spark, f"{run}/tables")


def stream_enriched_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the topic through the enriched-click append stream; the clicks it wrote."""
    ensure_utc(spark)
    run = new_run_dir(spark, "enriched_clicks")
    query = enriched.start_enriched_append(
        stored_topic_stream(spark, tables_dir), f"{run}/checkpoint", path=f"{run}/clicks", trigger=DRAIN, on_error="drop"
    )
    query.awaitTermination()
    return enriched.read_enriched(spark, f"{run}/clicks")


def click_app_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the counter and live-count queries side by side over the topic; rows and clicks
    of each serving table they leave."""
    ensure_utc(spark)
    run = new_run_dir(spark, "click_app")
    queries = app.start_app(
        spark, lambda: stored_topic_stream(spark, tables_dir), f"{run}/tables", f"{run}/checkpoints", DRAIN, on_error="drop"
    )
    app.await_app(spark, queries)
    return app.serving_summary(spark, f"{run}/tables")


def run_backfill(lines: DataFrame, target: str) -> None:
    """Parse landed lines, set the malformed ones aside with file and line number, and
    write the counter increments of each file. They replace what the file added before,
    so a rerun leaves the counters unchanged, and a folder may grow between runs."""
    found = clicks.line_clicks(lines, "drop")
    increments = counters.counter_increments(clicks.enrich_calendar(found), ["source_file"])
    files = lines.select("source_file").distinct()
    store.write_files(increments, files, target, store.FILE_COUNTERS)
    store.write_files(clicks.malformed_lines(lines), files, target, store.FILE_QUARANTINE)


def backfill_text_files(spark: SparkSession, path: str, target: str) -> None:
    """Load the landed text files under ``path`` into the counters of ``target``."""
    run_backfill(read_landed_lines(spark, path), target)


def backfill_counters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the landed historical files to the eight counters; the counters afterwards."""
    ensure_utc(spark)
    run = new_run_dir(spark, "backfill")
    run_backfill(read_table(spark, tables_dir, "click_lines"), f"{run}/tables")
    return store.read_counters(spark, f"{run}/tables")


def _unsent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct landed line that has a text."""
    return read_table(spark, tables_dir, "click_lines").filter(F.col("value") != "").distinct()


def republish_backfill_lines(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Publish each distinct non-empty landed line once as a keyless message to the text
    folder ``path`` (a new one by default); the messages as read back from it."""
    ensure_utc(spark)
    path = path or f"{new_run_dir(spark, 'republish')}/topic"
    topic_sink.publish_lines(_unsent_lines(spark, tables_dir), format="text", path=path)
    return topic_sink.as_messages(spark.read.option("lineSep", "\n").text(path))


def publish_failure_report(spark: SparkSession, tables_dir: str, max_bytes: int = 2000, destination: dict | None = None) -> DataFrame:
    """Publish the landed lines to a topic that refuses long messages; the refused lines with the reason.

    ``destination`` are the arguments of ``publish_lines`` (a topic and its brokers, or a
    text folder); by default a new text folder.
    """
    ensure_utc(spark)
    run = new_run_dir(spark, "publish")
    destination = destination or {"format": "text", "path": f"{run}/topic"}
    lines = _unsent_lines(spark, tables_dir)
    refused = topic_sink.publish_or_report(lines, topic_sink.too_long("value", max_bytes), f"{run}/refused", **destination)
    return refused.select("source_file", "line_no", F.octet_length("value").cast("long").alias("value_bytes"), "error")


#: Partitions of the running counts' state; about ten minutes of seconds need few.
STATE_PARTITIONS = "4"
#: So little state is held in memory, which commits each of the many short triggers sooner than RocksDB.
#: Checkpoint files are renamed without looking up links, which starts a process for each on a local disk.
LIVE_SETTINGS = {
    "spark.sql.shuffle.partitions": STATE_PARTITIONS,
    "spark.sql.streaming.stateStore.providerClass": MEMORY_STATE_STORE,
    "spark.sql.streaming.checkpointFileManagerClass": CHECKPOINT_FILES,
}


def _replayed_counts(spark: SparkSession, tables_dir: str) -> str:
    """Replay the stored topic to the live count, one trigger for each minute of arrivals; the folder of its tables."""
    ensure_utc(spark)
    run = new_run_dir(spark, "live_counts")
    files_each = stage_by_minute(read_table(spark, tables_dir, "click_messages"), f"{run}/topic")
    with settings(spark, LIVE_SETTINGS):
        query = live_counts.start_live_count_job(
            minute_stream(spark, f"{run}/topic", files_each), f"{run}/tables", f"{run}/checkpoint",
            trigger=DRAIN, on_error="drop", may_repeat=False, by_arrival=True,
        )
        query.awaitTermination()
    return f"{run}/tables"


def serving_table_totals(spark: SparkSession, tables_dir: str, debug: bool = False) -> DataFrame:
    """Replay the topic to the app's queries, then read its ten serving tables by name, as they
    stand at the end of the last message's minute. ``debug`` also prints the enriched clicks."""
    ensure_utc(spark)
    run = new_run_dir(spark, "serving_totals")
    messages = read_table(spark, tables_dir, "click_messages")
    files_each = stage_by_minute(messages, f"{run}/topic")
    # The counters take the whole topic at once, so they keep the session's shuffle width.
    queries = app.start_app(
        spark, lambda: minute_stream(spark, f"{run}/topic", files_each), f"{run}/tables", f"{run}/checkpoints", DRAIN, debug=debug,
        on_error="drop", may_repeat=False, by_arrival=True, counter_source=lambda: minute_stream(spark, f"{run}/topic"), live_settings=LIVE_SETTINGS,
    )
    app.await_app(spark, queries)
    # The staged minutes tell when the last message came, so the topic isn't read again for it.
    minutes = staged_minutes(spark, f"{run}/topic")
    return store.serving_totals(spark, f"{run}/tables", F.timestamp_seconds(F.lit(minutes[-1])) if minutes else None)


def expired_row_purge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the topic into the two tables whose rows expire, deleting expired rows from storage
    after each minute; how many rows each purge kept and removed."""
    ensure_utc(spark)
    run = new_run_dir(spark, "purges")
    files_each = stage_by_minute(read_table(spark, tables_dir, "click_messages"), f"{run}/topic")
    source = lambda: minute_stream(spark, f"{run}/topic", files_each)
    shared = {"trigger": DRAIN, "on_error": "drop", "by_arrival": True, "clock": staged_minutes(spark, f"{run}/topic").__getitem__}
    # Every batch is a minute with messages: none is run only to move the watermark.
    with settings(spark, {**LIVE_SETTINGS, "spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        queries = [
            counter_job.start_raw_table_job(source(), f"{run}/tables", f"{run}/checkpoints/raw", **shared),
            live_counts.start_live_count_job(source(), f"{run}/tables", f"{run}/checkpoints/live", may_repeat=False, purge=True, **shared),
        ]
        app.await_app(spark, queries)
    return store.read_purges(spark, f"{run}/tables")


def _write_batches(rows: DataFrame, target: str, table: str, partition_by: list[str]) -> None:
    """Write the rows of many finished batches at once, each into its own folder."""
    rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(f"{target}/{table}")


def counter_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the counter query's committed batches into one snapshot, add the landed files, and
    read the counters: the clicks in the snapshot and all of them."""
    target = f"{new_run_dir(spark, 'counter_rollup')}/tables"
    _write_batches(offsets.counter_increment_by_batch(spark, tables_dir), target, store.COUNTERS, ["batch_id", "counter"])
    store.rollup_counters(spark, target, offsets.last_committed_batch(spark, tables_dir))
    folded = spark.read.schema(COUNTER_ROW).parquet(store.rollup_path(spark, target))
    run_backfill(read_table(spark, tables_dir, "click_lines"), target)
    named = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    key = ["counter", "key1", F.coalesce("key2", F.lit("")).alias("city"), F.col("key2").isNull().alias("no_city")]
    before = folded.select(*key, F.col("click_count").alias("folded"))
    total = store.read_counters(spark, target).select(*key, "key2", "click_count")
    joined = total.join(before, ["counter", "key1", "city", "no_city"], "left")
    return joined.select("counter", "key1", "key2", named(F.col("folded")).alias("folded"), "click_count")


def raw_table_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the committed batches of the raw click table into one snapshot; the rows alive at their last click."""
    target = f"{new_run_dir(spark, 'raw_compaction')}/tables"
    found = offsets.committed_clicks(spark, tables_dir)
    writes = found.groupBy("batch_id", *clicks.CLICK_COLUMNS).agg(F.max("timestamp").alias("written_at"))
    _write_batches(writes, target, store.RAW_TABLE, ["batch_id"])
    store.compact_raw_table(spark, target, offsets.last_committed_batch(spark, tables_dir))
    return store.newest_raw_rows(spark, target)


def live_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-second table that the live count leaves after the topic's last message."""
    return store.read_interval_table(spark, _replayed_counts(spark, tables_dir))


def live_count_revisions_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live count's changelog: for each minute of arrivals the seconds whose running count changed."""
    log = live_counts.revisions_log(spark, _replayed_counts(spark, tables_dir))
    return log.select((F.col("written_at") - F.expr(f"INTERVAL {MINUTE} SECONDS")).alias("arrival_minute"), "click_time", "click_count")


def update_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision the live count emitted, by trigger: batch_id, click_time, click_count, written_at."""
    return live_counts.revisions_log(spark, _replayed_counts(spark, tables_dir))


def live_dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the topic's clicks as they arrive and serve every dashboard poll the series stored at its time."""
    tables = _replayed_counts(spark, tables_dir)
    writes = store.read_interval_writes(spark, tables).withColumnRenamed("batch_id", "write_id")
    served = series.poll_series(read_table(spark, tables_dir, "dashboard_polls"), writes)
    return series.poll_series_positions(served)
