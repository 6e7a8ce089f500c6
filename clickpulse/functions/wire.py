"""Column expressions for the click wire format ``yyyy-MM-dd HH:mm:ss,<country>,<city>``.

Lines are split the way ``String.split(",")`` does on the JVM: at every comma, with
no quoting, and trailing empty fields removed. Times are read like a lenient
``SimpleDateFormat("yyyy-MM-dd HH:mm:ss")``: fields may be unpadded, values past
their range roll over into the next unit, and text after the seconds is ignored.
Every expression here is a native Spark expression, so it runs inside whole-stage
code generation and does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading time of a click line: 4-digit year, 1-2 digits in every other field,
# one space between date and time. Anything may follow the seconds.
LENIENT_TIME_PREFIX = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"

# The same with two digits in every field, as nearly all lines have it: its numbers stand at fixed places.
PADDED_TIME_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
LONE_DIGIT = r"(?<![0-9])([0-9])(?![0-9])"

# The exact, zero-padded form a strict reader accepts (the whole text).
STRICT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Output format of a click line's time.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """Split at every comma and drop trailing empty fields.

    An empty line gives one empty field and a line of only commas gives none,
    as on the JVM. Trailing commas are trimmed (so a final carriage return stays
    a field of its own) and the split on one literal character takes the JVM's
    fast path, without a regular expression.
    """
    line = _col(line)
    trimmed = F.rtrim(line, F.lit(","))
    return F.when((trimmed == "") & (line != ""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, ",", -1)
    )


def leading_fields(line: Column | str, n: int = 3) -> Column:
    """The first ``n`` fields of a line (the rest stays in field ``n``), without trimming.

    The first fields of a line are the same whether or not trailing empty fields
    are dropped, so readers of fields 0 to 2 need no trimming.
    """
    return F.split(_col(line), ",", n + 1)


def has_fields(line: Column | str, n: int = 3) -> Column:
    """True when at least ``n`` fields remain after trailing empty fields are dropped."""
    trimmed = F.rtrim(_col(line), F.lit(","))
    # With n - 1 commas or more, the text before the last of those is shorter than the whole.
    return F.octet_length(F.substring_index(trimmed, ",", n - 1)) < F.octet_length(trimmed)


def field(fields: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, null when absent."""
    return F.get(_col(fields), index)


def time_text(line: Column | str) -> Column:
    """The text before the first comma, or the whole line."""
    return F.substring_index(_col(line), ",", 1)


def is_lenient_time(text: Column | str) -> Column:
    """True when the text starts with a time the lenient reader accepts.

    Such a time has no comma, so a whole line gives the same answer as its first field.
    """
    return _col(text).rlike(LENIENT_TIME_PREFIX)


def _time_parts(text: Column) -> list[Column]:
    # Without a match the text is empty, so every part is null.
    matched = F.regexp_replace(F.regexp_extract(text, LENIENT_TIME_PREFIX, 0), LONE_DIGIT, "0$1")
    padded = F.when(text.rlike(PADDED_TIME_PREFIX), text).otherwise(matched)
    return [F.substring(padded, at, size).try_cast("int") for at, size in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]


def _lenient_date(year: Column, month: Column, day: Column) -> Column:
    # January 1 of the year, plus (month - 1) months, plus (day - 1) days: the way a
    # lenient calendar rolls month 13 into the next year and February 30 into March.
    return F.date_add(F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1), day - 1)


def lenient_timestamp(text: Column | str) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` leniently into a UTC timestamp; null if unreadable.

    ``2026-02-30 00:00:00`` is March 2, hour 33 is 09:00 of the next day, and
    ``2026-3-2 9:5:7`` or ``... 09:05:07.250`` read as whole seconds. Without a
    match every part is null, and so is the result.
    """
    year, month, day, hour, minute, second = _time_parts(_col(text))
    days = F.unix_date(_lenient_date(year, month, day)).cast("long")
    return F.timestamp_seconds(days * 86400 + hour * 3600 + minute * 60 + second)


def strict_time_ok(text: Column | str) -> Column:
    """True only for exact zero-padded ``yyyy-MM-dd HH:mm:ss`` naming a real instant."""
    text = _col(text)
    year, month, day, hour, minute, second = _time_parts(text)
    in_range = (
        month.between(1, 12)
        & hour.between(0, 23)
        & minute.between(0, 59)
        & second.between(0, 59)
        & (day >= 1)
    )
    same_day = F.dayofmonth(_lenient_date(year, month, day)) == day
    return F.coalesce(text.rlike(STRICT_TIME_TEXT) & in_range & same_day, F.lit(False))


def encode_click_line(click_time: Column | str, country: Column | str, city: Column | str) -> Column:
    """Format a click back into a wire line: zero-padded UTC time, country, city.

    ``concat`` (not ``concat_ws``) keeps a null name from silently shifting fields;
    empty names stay empty and nothing is quoted.
    """
    when = _col(click_time)
    seconds = F.unix_seconds(when)
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    clock = F.pmod(seconds, F.lit(86400))
    text = F.concat(
        F.date_format(day, "yyyy-MM-dd"),
        F.lit(" "),
        F.lpad((clock / 3600).cast("int").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.floor(F.pmod(clock, F.lit(3600)) / 60).cast("int").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.pmod(clock, F.lit(60)).cast("int").cast("string"), 2, "0"),
    )
    return F.concat(text, F.lit(","), _col(country), F.lit(","), _col(city))


def decode_value(value: Column | str) -> Column:
    """A message value's bytes as UTF-8 text (null stays null)."""
    return _col(value).cast("string")
