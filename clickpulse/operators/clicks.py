"""From messages and landed lines to typed clicks.

The click rule: a line split at every comma (trailing empty fields dropped) is a
click when at least three fields remain and field 0 reads leniently as
``yyyy-MM-dd HH:mm:ss``. ``click_time`` is that UTC instant; country and city are
fields 1 and 2, unchanged (names with commas are cut by the split and stay cut).

Both sources may hold copies: the same (topic, partition, offset) or the same
(source_file, line_no) means the same row. Copies are removed on the narrowest
projection that the caller needs, after parsing and filtering, so the shuffle that
removes them carries only a few small columns; the partial (map-side) hash
aggregate of ``distinct`` drops copies inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import calendar, wire

MESSAGE_KEY = ["topic", "partition", "offset"]
LINE_KEY = ["source_file", "line_no"]

# Reasons a line is not a click, in the order they are tested.
REASON_EMPTY = "empty"
REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_TIME = "bad_time"


def is_click(line: Column | str) -> Column:
    """True when a line is a click: three fields remain and field 0 reads as a time.

    Made of cheap tests only (a trim, a search for commas and one match), so it
    can be pushed into the scan stage without repeating the time arithmetic.
    """
    line = F.col(line) if isinstance(line, str) else line
    return F.coalesce(wire.has_fields(line) & wire.is_lenient_time(line), F.lit(False))


def parsed_columns(line: Column | str) -> list[Column]:
    """``click_time, country, city`` and ``reason`` (null for a click) of a text line."""
    line = F.col(line) if isinstance(line, str) else line
    fields = wire.leading_fields(line)
    reason = malformed_reason(line)
    return [
        wire.lenient_timestamp(line).alias("click_time"),
        wire.field(fields, 1).alias("country"),
        wire.field(fields, 2).alias("city"),
        reason.alias("reason"),
    ]


def click_columns(line: Column | str) -> list[Column]:
    """``click_time, country, city`` of a line already known to be a click."""
    line = F.col(line) if isinstance(line, str) else line
    fields = wire.leading_fields(line)
    return [
        wire.lenient_timestamp(line).alias("click_time"),
        wire.field(fields, 1).alias("country"),
        wire.field(fields, 2).alias("city"),
    ]


def with_parse(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Append ``click_time, country, city, reason`` parsed from ``line_col``."""
    return df.select("*", *parsed_columns(line_col))


def decoded_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Messages with their value decoded as UTF-8 text in ``line``; the key is dropped.

    ``keep`` names further columns to carry along (such as a batch id).
    """
    return messages.select(
        *(keep or []), "topic", "partition", "offset", "timestamp", wire.decode_value("value").alias("line")
    )


def first_copies(messages: DataFrame) -> DataFrame:
    """One of the copies of each message, for rows that carry whole texts.

    Rows are dealt out by message before they are compared: a task that reads a large file
    would otherwise hold all of its texts in memory, though hardly any of them are copies.
    """
    return messages.repartition(*MESSAGE_KEY).dropDuplicates(MESSAGE_KEY)


def malformed_reason(line: Column | str) -> Column:
    """Why a line is not a click (``empty``, ``too_few_fields``, ``bad_time``), null for a click."""
    line = F.col(line) if isinstance(line, str) else line
    return (
        F.when(line.isNull() | (line == ""), F.lit(REASON_EMPTY))
        .when(~wire.has_fields(line), F.lit(REASON_TOO_FEW_FIELDS))
        .when(~wire.is_lenient_time(line), F.lit(REASON_BAD_TIME))
    )


def fail_on_malformed(df: DataFrame, where: list[str], line_col: str = "line") -> DataFrame:
    """Stop the job with a clear error at the first malformed line instead of skipping it.

    The check is a filter predicate, so it runs whatever columns the caller keeps.
    """
    reason = malformed_reason(line_col)
    location = F.concat_ws(" ", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in where])
    message = F.concat(
        F.lit("malformed click line ("), reason, F.lit(") at "), location,
        F.lit(": "), F.coalesce(F.substring(F.col(line_col), 1, 200), F.lit("<null>")),
    )
    return df.filter(F.when(reason.isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))


def parse_messages(messages: DataFrame, on_error: str = "fail", keep: list[str] | None = None) -> DataFrame:
    """Decoded, parsed messages: the message columns plus ``click_time, country, city, reason``.

    ``on_error="fail"`` stops the job at the first malformed message with its
    location; ``"drop"`` keeps the rows so that the caller can filter or quarantine.
    """
    decoded = decoded_messages(messages, keep)
    if on_error == "fail":
        decoded = fail_on_malformed(decoded, MESSAGE_KEY)
    elif on_error != "drop":
        raise ValueError("on_error must be 'fail' or 'drop'")
    return with_parse(decoded)


CLICK_COLUMNS = ("click_time", "country", "city")


def message_clicks(
    messages: DataFrame,
    on_error: str = "fail",
    distinct: bool = True,
    columns: tuple[str, ...] | list[str] = ("timestamp", *CLICK_COLUMNS),
) -> DataFrame:
    """One typed click per distinct message: topic, partition, offset and ``columns``
    (any of timestamp, click_time, country, city).

    Copies are identical rows, so removing them is a ``distinct`` over the key and
    just the columns the caller needs: a hash aggregate, partially applied in each
    task before the (narrow) shuffle.
    """
    decoded = decoded_messages(messages)
    if on_error == "fail":
        decoded = fail_on_malformed(decoded, MESSAGE_KEY)
    elif on_error != "drop":
        raise ValueError("on_error must be 'fail' or 'drop'")
    parsed = decoded.filter(is_click("line")).select(*MESSAGE_KEY, "timestamp", *click_columns("line"))
    found = parsed.select(*MESSAGE_KEY, *columns)
    return found.distinct() if distinct else found


def line_clicks(
    lines: DataFrame,
    on_error: str = "fail",
    distinct: bool = True,
    columns: tuple[str, ...] | list[str] = CLICK_COLUMNS,
) -> DataFrame:
    """One typed click per distinct landed line: source_file, line_no and ``columns``."""
    named = lines.withColumnRenamed("value", "line")
    if on_error == "fail":
        named = fail_on_malformed(named, LINE_KEY)
    found = named.filter(is_click("line")).select(*LINE_KEY, *click_columns("line")).select(*LINE_KEY, *columns)
    return found.distinct() if distinct else found


def click_names(rows: DataFrame, key: list[str], line_col: str = "line") -> DataFrame:
    """One row per distinct click with ``names``, all its fields after the time; lines that are no clicks are left out."""
    found = rows.filter(is_click(line_col)).select(*key, F.filter(wire.split_fields(line_col), lambda x, i: i > 0).alias("names"))
    return found.distinct()


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Every distinct message that is not a click, with its reason (empty, too_few_fields, bad_time)."""
    return (
        parse_messages(messages, "drop")
        .filter(F.col("reason").isNotNull())
        .select(*MESSAGE_KEY, "timestamp", F.col("line").alias("value"), "reason")
        .distinct()
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Every distinct landed line that is not a click, with its file, line number and reason."""
    return (
        with_parse(lines.withColumnRenamed("value", "line"))
        .filter(F.col("reason").isNotNull())
        .select(*LINE_KEY, F.col("line").alias("value"), "reason")
        .distinct()
    )


def enrich_calendar(clicks: DataFrame, time_col: str = "click_time") -> DataFrame:
    """Append month, day, year, hour, week, day_of_year and day_of_month (UTC)."""
    return clicks.select("*", *calendar.calendar_columns(time_col))
