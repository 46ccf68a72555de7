"""Word jobs over text lines: tokens, counts, running counts, windows, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.functions.text import whitespace_tokens
from rillflow.functions.windows import add_ms, time_window
from rillflow.operators.running import running_count
from rillflow.plans.sql_parts import TOKENS
from rillflow.sources import read_feed

ARRIVAL_WINDOW = "5 seconds"
# log2 of the HLL sketch's bucket count: relative error about 1.04 / sqrt(2^16), about 0.4%.
HLL_LG_K = 16


def tokens(lines: DataFrame) -> DataFrame:
    """One row per token: ``seq, pos`` (1-based), ``word``, plus the line's other columns."""
    return (lines.select("*", F.posexplode(whitespace_tokens(F.col("line"))).alias("pos", "word"))
            .withColumn("pos", (F.col("pos") + 1).cast("int")).drop("line"))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positioned tokens of each text line, split at single ASCII whitespace characters."""
    return tokens(read_feed(spark, data_dir, "text_lines")).select("seq", "pos", "word")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over all lines (partial counts before the shuffle)."""
    return (tokens(read_feed(spark, data_dir, "text_lines").select("seq", "line"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token with its word's occurrences so far, in line and position order.

    Frequent words are skewed; the count is a bucketed prefix scan per word,
    so a frequent word is spread over many tasks.
    """
    toks = tokens(read_feed(spark, data_dir, "text_lines").select("seq", "line"))
    return running_count(toks).select("seq", "pos", "word", "count")


def windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per 5 s arrival-time window of the lines."""
    return (tokens(read_feed(spark, data_dir, "text_lines"))
            .groupBy(time_window(F.col("arrival_ts"), ARRIVAL_WINDOW).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "count"))


def fastest_growing(counts: DataFrame, size_ms: int, most: int) -> DataFrame:
    """The ``most`` words per window whose count grew most over the window just before.

    ``counts`` has one row per ``window_start, word`` with its ``count``. Each task keeps only
    its own best words of a window before they are ranked together.
    """
    earlier = Window.partitionBy("word").orderBy("window_start")
    follows = F.lag("window_start").over(earlier) == add_ms(F.col("window_start"), -size_ms)
    growth = F.col("count") - F.when(follows, F.lag("count").over(earlier)).otherwise(0)
    best = Window.partitionBy("window_start").orderBy(F.desc("growth"), F.desc("count"), "word")
    return (counts.withColumn("growth", growth).where("growth > 0").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= most).select("window_start", "rank", "word", "count", "growth"))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a text feed is suddenly about: the ten fastest-growing words of every ten minutes."""
    counts = (tokens(read_feed(spark, data_dir, "text_lines")).where("word <> ''")
              .groupBy(time_window(F.col("arrival_ts"), "10 minutes").alias("w"), "word")
              .agg(F.count(F.lit(1)).alias("count")).select(F.col("w.start").alias("window_start"), "word", "count"))
    return fastest_growing(counts, 600_000, 10)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words (HLL sketch) and the exact token count.

    The sketch skips empty strings, so every word gets a character in front.
    """
    return (tokens(read_feed(spark, data_dir, "text_lines").select("seq", "line"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("."), "word"), HLL_LG_K)).alias("distinct_words"),
                 F.count(F.lit(1)).alias("tokens")))


# Checking SQL (DuckDB) of what each job returns, over the raw feeds.

TOKENIZE_LINES_SQL = "WITH " + TOKENS + """
SELECT seq, pos, word FROM tokens"""

WORD_COUNT_SQL = "WITH " + TOKENS + """
SELECT word, count(*) AS count FROM tokens GROUP BY word"""

RUNNING_WORD_COUNT_SQL = "WITH " + TOKENS + """
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM tokens"""

WINDOWED_WORD_COUNT_SQL = "WITH " + TOKENS + """
SELECT time_bucket(INTERVAL 5 SECOND, arrival_ts) AS window_start,
       time_bucket(INTERVAL 5 SECOND, arrival_ts) + INTERVAL 5 SECOND AS window_end, word, count(*) AS count
FROM tokens GROUP BY ALL"""

TRENDING_WORDS_SQL = "WITH " + TOKENS + """,
counts AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, arrival_ts) AS window_start, word, count(*) AS count
  FROM tokens WHERE word <> '' GROUP BY ALL),
grown AS (
  SELECT now.*, now.count - coalesce(before.count, 0) AS growth
  FROM counts now LEFT JOIN counts before
    ON before.word = now.word AND before.window_start = now.window_start - INTERVAL 10 MINUTE)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY growth DESC, count DESC, word) AS rank,
       word, count, growth
FROM grown WHERE growth > 0 QUALIFY rank <= 10"""
