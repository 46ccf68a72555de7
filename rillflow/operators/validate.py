"""Validation, de-duplication by arrival and rejects routing of raw feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.functions.text import field, seconds_to_ms, space_fields

# Reasons a raw reading is rejected, checked in this order.
READING_REASONS = ("null_key", "null_time", "bad_time", "null_value", "nan_value")

# Times further from 1970 than this (about 285,000 years) are no epoch
# milliseconds, and may not fit a timestamp.
MOST_TIME_MS = 9_000_000_000_000_000


def dedupe_arrivals(df: DataFrame, parts: int | None = None) -> DataFrame:
    """Keep one row per ``seq``: a re-delivered row is an exact copy of the first.

    With ``parts``, rows are dealt over so many partitions first, and sorted only there.
    """
    return (df.repartition(parts, "seq") if parts else df).dropDuplicates(["seq"])


def valid_temperature(temp: Column) -> Column:
    """Temperature is present and a number (NaN is not)."""
    return temp.isNotNull() & ~F.isnan(temp)


def usable_time(ts_ms: Column) -> Column:
    """Time is present and can be epoch milliseconds (nanoseconds, for one, can not)."""
    return ts_ms.isNotNull() & ts_ms.between(-MOST_TIME_MS, MOST_TIME_MS)


def reading_outcome(df: DataFrame, for_timestamp: bool = False) -> Column:
    """First rejection reason of an epoch-millisecond reading, or null if valid.

    A time that may not fit a timestamp is a reason (bad_time) only ``for_timestamp``.
    """
    return (F.when(F.col("sensor_id").isNull(), "null_key")
            .when(F.col("ts_ms").isNull(), "null_time")
            .when(F.lit(for_timestamp) & ~usable_time(F.col("ts_ms")), "bad_time")
            .when(F.col("temperature").isNull(), "null_value")
            .when(F.isnan("temperature"), "nan_value"))


def valid_readings(readings: DataFrame, parts: int | None = None) -> DataFrame:
    """Readings with a key, a time and a numeric temperature, once per seq.

    Any time counts, also one that fits no timestamp: jobs on these rows use the number.
    ``parts`` is that of ``dedupe_arrivals``.
    """
    return dedupe_arrivals(readings.where(
        F.col("sensor_id").isNotNull() & F.col("ts_ms").isNotNull()
        & valid_temperature(F.col("temperature"))), parts)


def split_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean readings (with a UTC ``ts``) and rejects (raw columns plus ``reason``)."""
    tagged = dedupe_arrivals(readings).withColumn("reason", reading_outcome(readings, for_timestamp=True))
    clean = tagged.where(F.col("reason").isNull()).select(
        "seq", "sensor_id", F.timestamp_millis("ts_ms").alias("ts"), "temperature", "arrival_ts")
    rejects = tagged.where(F.col("reason").isNotNull()).select(
        "seq", "sensor_id", "ts_ms", "temperature", "arrival_ts", "reason")
    return clean, rejects


def parse_reading_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC; null unless the text is exactly that form.

    The pattern check rejects extra characters and white space; the parser
    rejects impossible dates and times such as hour 25 or 30 February.
    """
    exact = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +00:00")),
                                F.lit("yyyy-MM-dd HH:mm:ss XXX"))
    return F.when(exact, parsed)


@dataclass(frozen=True)
class Outcomes:
    """One validated frame: every row with ``reason`` (null when valid), and the
    columns of its clean and rejected forms."""

    tagged: DataFrame
    clean_columns: list[str]
    reject_columns: list[str]

    @property
    def clean(self) -> DataFrame:
        return self.tagged.where(F.col("reason").isNull()).select(*self.clean_columns)

    @property
    def rejects(self) -> DataFrame:
        return self.tagged.where(F.col("reason").isNotNull()).select(*self.reject_columns)

    def split(self) -> tuple[DataFrame, DataFrame]:
        return self.clean, self.rejects


def text_time_outcomes(readings_text: DataFrame) -> Outcomes:
    """Text-time readings with parsed ``ts`` and a reason: null_key, bad_time or null_value."""
    parsed = dedupe_arrivals(readings_text).withColumn("ts", parse_reading_time(F.col("reading_time")))
    reason = (F.when(F.col("sensor_id").isNull(), "null_key")
              .when(F.col("ts").isNull(), "bad_time")
              .when(~valid_temperature(F.col("temperature")), "null_value"))
    return Outcomes(parsed.withColumn("reason", reason),
                    ["seq", "sensor_id", "ts", "temperature", "arrival_ts"],
                    ["seq", "sensor_id", "reading_time", "temperature", "arrival_ts", "reason"])


def split_text_time_readings(readings_text: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean text-time readings with parsed ``ts``, and rejects with a reason."""
    return text_time_outcomes(readings_text).split()


def keyed_numeric_readings(readings: DataFrame) -> DataFrame:
    """Readings with a key and a numeric temperature, once per seq.

    The reading's own time is not checked: jobs on these rows use arrival time.
    """
    return dedupe_arrivals(readings.where(
        F.col("sensor_id").isNotNull() & valid_temperature(F.col("temperature"))))


valid_text_readings = keyed_numeric_readings


def command_outcomes(commands: DataFrame) -> Outcomes:
    """Gate commands with ``close_ts`` and a reason: null_key, null_duration or bad_duration."""
    reason = (F.when(F.col("sensor_id").isNull(), "null_key")
              .when(F.col("duration_ms").isNull(), "null_duration")
              .when(F.col("duration_ms") <= 0, "bad_duration"))
    close = F.when(F.col("duration_ms") > 0,
                   F.timestamp_micros(F.unix_micros("arrival_ts") + F.col("duration_ms") * 1000))
    tagged = dedupe_arrivals(commands).withColumn("reason", reason).withColumn("close_ts", close)
    return Outcomes(tagged, ["seq", "sensor_id", "duration_ms", "arrival_ts", "close_ts"],
                    ["seq", "sensor_id", "duration_ms", "arrival_ts", "reason"])


def split_switch_commands(commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid gate commands with their closing time, and rejects with a reason."""
    return command_outcomes(commands).split()


def level_outcomes(levels: DataFrame) -> Outcomes:
    """Smoke levels with ``is_high`` (exactly ``HIGH``); a null level is the reason null_level."""
    tagged = (dedupe_arrivals(levels)
              .withColumn("reason", F.when(F.col("level").isNull(), "null_level"))
              .withColumn("is_high", F.col("level") == "HIGH"))
    return Outcomes(tagged, ["seq", "level", "arrival_ts", "is_high"], ["seq", "level", "arrival_ts", "reason"])


def split_smoke_levels(levels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Level changes with ``is_high`` (exactly ``HIGH``), and rows with no level."""
    return level_outcomes(levels).split()


def split_event_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``key seconds`` lines into events with ``ts_ms``; other lines are rejects.

    Split at single spaces with trailing empty fields dropped; fields after
    the second are ignored. Valid when two fields remain and the second is a
    signed integer whose milliseconds fit 64 bits.
    """
    return event_line_outcomes(lines).split()


def event_line_outcomes(lines: DataFrame) -> Outcomes:
    """Event lines with ``key``, ``ts_ms`` and a reason (bad_line) when they do not parse."""
    fields = space_fields(F.col("line"))
    parsed = lines.select("*", field(fields, 1).alias("key"),
                          seconds_to_ms(field(fields, 2)).alias("ts_ms"))
    tagged = parsed.withColumn("reason", F.when(F.col("ts_ms").isNull(), "bad_line"))
    return Outcomes(tagged, ["seq", "feed", "key", "ts_ms", "arrival_ts"], ["seq", "feed", "line"])


def parse_events(lines: DataFrame, feed: str | None = "feed_1") -> DataFrame:
    """Valid events of one feed (or of all feeds when ``feed`` is None)."""
    if feed is not None:
        lines = lines.where(F.col("feed") == feed)
    return split_event_lines(lines)[0]


def split_kv_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``key word`` lines; lines with fewer than two fields are rejects."""
    return kv_line_outcomes(lines).split()


def kv_line_outcomes(lines: DataFrame) -> Outcomes:
    """Key-value lines with ``key``, ``value`` and a reason (bad_line) when under two fields."""
    fields = space_fields(F.col("line"))
    parsed = lines.select("*", F.size(fields).alias("_n"),
                          field(fields, 1).alias("key"), field(fields, 2).alias("value"))
    tagged = parsed.withColumn("reason", F.when(F.col("_n") < 2, "bad_line")).drop("_n")
    return Outcomes(tagged, ["seq", "key", "value", "arrival_ts"], ["seq", "line"])
