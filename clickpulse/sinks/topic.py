"""Publishing click lines to the click topic as keyless messages.

Each line becomes one message with a null key and the line's UTF-8 bytes as its
value, unchanged (no trimming, quoting or validation). The destination is a
Kafka topic (``format="kafka"``, broker list and topic as parameters) or a text
folder (``format="text"``), one line per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_messages(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """``key BINARY (null), value BINARY`` for every line."""
    return lines.select(F.lit(None).cast("binary").alias("key"), F.encode(F.col(line_col), "UTF-8").alias("value"))


def publish_lines(
    lines: DataFrame,
    format: str = "kafka",
    topic: str | None = None,
    brokers: str | None = None,
    path: str | None = None,
    line_col: str = "value",
    options: dict[str, str] | None = None,
) -> None:
    """Write every line as one keyless message to a topic or a text folder."""
    opts = dict(options or {})
    if format == "kafka":
        if not (brokers and topic):
            raise ValueError("publishing to kafka needs brokers and a topic")
        (
            as_messages(lines, line_col)
            .write.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("topic", topic)
            .options(**opts)
            .save()
        )
        return
    if path is None:
        raise ValueError("a text destination needs a path")
    lines.select(F.col(line_col).alias("value")).write.mode("append").options(**opts).text(path)


def too_long(value: Column | str, max_bytes: int) -> Column:
    """Why a topic refuses a value longer than ``max_bytes`` in UTF-8; null if it takes it."""
    size = F.octet_length(value)
    return F.when(size > max_bytes, F.format_string("message of %d bytes exceeds the limit of %d", size, F.lit(max_bytes)))


def publish_or_report(lines: DataFrame, refusal: Column, report_path: str, **destination) -> DataFrame:
    """Publish every line that is not refused, and store the others with their ``error``; returns those.

    ``refusal`` says for each line why the topic would refuse it, or is null. Refused lines
    never reach the sink, where a single one would end the job with lines unsent. The report
    is stored first, so it is complete even if the destination fails later.
    """
    judged = lines.withColumn("error", refusal)
    judged.filter(F.col("error").isNotNull()).write.mode("overwrite").parquet(report_path)
    publish_lines(judged.filter(F.col("error").isNull()), **destination)
    return lines.sparkSession.read.schema(judged.schema).parquet(report_path)


def start_publishing(
    lines,
    checkpoint: str,
    format: str = "kafka",
    topic: str | None = None,
    brokers: str | None = None,
    path: str | None = None,
    line_col: str = "value",
    trigger: dict | None = None,
):
    """Publish a stream of lines as keyless messages to a Kafka topic or a text folder."""
    if format == "kafka":
        if not (brokers and topic):
            raise ValueError("publishing to kafka needs brokers and a topic")
        writer = (
            as_messages(lines, line_col).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", brokers).option("topic", topic)
        )
    else:
        if path is None:
            raise ValueError("a text destination needs a path")
        writer = lines.select(F.col(line_col).alias("value")).writeStream.format("text").option("path", path)
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
