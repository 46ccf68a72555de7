"""Shared pieces of the checking SQL (DuckDB dialect) that states what the jobs return.

Each job module keeps the full SQL of what its job returns as a constant
named for it; these fragments state the parsing and validation rules once.
Tables are the raw feeds, registered as views under their feed names.
"""

# Parsed events of both feeds: split at single spaces, trailing empty fields
# dropped, field 2 a signed integer whose milliseconds fit 64 bits.
PARSED_EVENTS = """
parsed_events AS (
  SELECT seq, feed, key, CAST(ms AS BIGINT) AS ts_ms, arrival_ts FROM (
    SELECT seq, feed, arrival_ts, fields[1] AS key,
           CASE WHEN len(fields) >= 2 AND length(fields[2]) <= 24
                     AND regexp_full_match(fields[2], '[+-]?[0-9]+')
                THEN CAST(fields[2] AS HUGEINT) * 1000 END AS ms
    FROM (SELECT seq, feed, arrival_ts,
                 CASE WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                      ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS fields
          FROM event_lines))
  WHERE ms BETWEEN -9223372036854775808 AND 9223372036854775807
)"""

# Feed-1 events with M, the largest event time of any earlier arrival.
FEED1_WITH_MAX_BEFORE = PARSED_EVENTS + """,
feed1 AS (
  SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM parsed_events WHERE feed = 'feed_1'
)"""

# Feed-1 events with window bounds and lateness class (delay 5 s, lateness 5 s).
FEED1_CLASSIFIED = FEED1_WITH_MAX_BEFORE + """,
classified AS (
  SELECT *, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS window_start_ms,
         ts_ms - (((ts_ms % 5000) + 5000) % 5000) + 5000 AS window_end_ms,
         CASE WHEN m IS NULL OR m - 5000 < ts_ms - (((ts_ms % 5000) + 5000) % 5000) + 5000 THEN 'on_time'
              WHEN m - 5000 < ts_ms - (((ts_ms % 5000) + 5000) % 5000) + 10000 THEN 'allowed'
              ELSE 'dropped' END AS lateness_class
  FROM feed1
)"""

# Valid epoch-millisecond readings, once per arrival.
VALID_READINGS = """
valid_readings AS (
  SELECT DISTINCT * FROM readings
  WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
)"""

# Text-time readings with a key and a numeric temperature, once per arrival.
VALID_TEXT_READINGS = """
valid_text AS (
  SELECT DISTINCT * FROM readings_text
  WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
)"""

# Tokens of text lines: split at single ASCII whitespace after removing the trailing run.
TOKENS = """
tokens AS (
  SELECT seq, arrival_ts, CAST(pos AS INTEGER) AS pos, word FROM (
    SELECT seq, arrival_ts, unnest(toks) AS word, generate_subscripts(toks, 1) AS pos FROM (
      SELECT seq, arrival_ts,
             CASE WHEN line <> '' AND regexp_replace(line, '[ \\t\\n\\v\\f\\r]+$', '') = '' THEN []::VARCHAR[]
                  ELSE regexp_split_to_array(regexp_replace(line, '[ \\t\\n\\v\\f\\r]+$', ''), '[ \\t\\n\\v\\f\\r]') END AS toks
      FROM text_lines))
)"""
