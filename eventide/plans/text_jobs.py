"""Named jobs over raw text: prose word counts and sensor line handling.

Each job takes a SparkSession and the folder holding the tables.  Jobs that
write output do so under a fresh folder of the session's checkpoint root and
return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventide.operators import text as ops
from eventide.plans import sql_text
from eventide.session import fresh_folder, write_branches
from eventide.sinks import files
from eventide.sources import tables


def tokenize(spark: SparkSession, base: str) -> DataFrame:
    """Lower-case word tokens of every prose line, each with the count one."""
    return ops.tokenize(tables.text_lines(spark, base))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Final count of every word over all prose lines."""
    return ops.word_count(tables.text_lines(spark, base))


def running_word_count(spark: SparkSession, base: str) -> DataFrame:
    """For every word occurrence, the count of that word so far."""
    return ops.running_word_count(tables.text_lines(spark, base))


WORD_COUNT_SCHEMA = StructType(
    [StructField("word", StringType()), StructField("count", LongType())]
)


def word_count_to_csv(spark: SparkSession, base: str, sep: str = " ") -> DataFrame:
    """Count words, write ``word count`` lines to a fresh folder, read them back."""
    out = fresh_folder(spark, "word-count-csv")
    files.write_delimited(ops.word_count(tables.text_lines(spark, base)), out, sep=sep)
    return files.read_delimited(spark, out, WORD_COUNT_SCHEMA, sep=sep)


def sink_text_lines(spark: SparkSession, base: str) -> DataFrame:
    """Write word counts as ``(word,count)`` text lines and read the lines back."""
    out = fresh_folder(spark, "word-count-text")
    counts = ops.word_count(tables.text_lines(spark, base))
    files.write_text_lines(counts.select(files.tuple_line("word", "count").alias("line")), "line", out)
    return files.read_text_lines(spark, out)


def line_length(spark: SparkSession, base: str) -> DataFrame:
    """Length in code points of every raw sensor line."""
    return ops.line_length(tables.sensor_lines(spark, base))


def explode_fields(spark: SparkSession, base: str) -> DataFrame:
    """One row per comma-separated field of every raw sensor line."""
    return ops.explode_fields(tables.sensor_lines(spark, base))


def filter_prefix(spark: SparkSession, base: str, prefix: str = "sensor_1") -> DataFrame:
    """Raw sensor lines starting with ``prefix``."""
    return ops.filter_prefix(tables.sensor_lines(spark, base), prefix)


def line_transform_fanout(spark: SparkSession, base: str, prefix: str = "sensor_1") -> DataFrame:
    """Line lengths, comma fields and prefix lines from one read, each to its own output.

    One scan builds every output row of a line at once; the write is
    partitioned by branch, so each branch lands in its own folder.
    """
    rows = ops.fanout(tables.sensor_lines(spark, base), prefix)
    return write_branches(rows, "line-fanout", "branch").select("branch", "line_id", "pos", "value", "n")


_FIELDS = sql_text.FIELDS
_TOKENS = sql_text.TOKENS

TOKENIZE_SQL = f"""
WITH t AS (SELECT line_id, {_TOKENS} AS toks FROM text_lines)
SELECT line_id, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS word, 1 AS one
FROM t WHERE len(toks) > 0
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_TOKENS}) AS word FROM text_lines) GROUP BY word
"""

RUNNING_WORD_COUNT_SQL = f"""
WITH t AS (SELECT line_id, {_TOKENS} AS toks FROM text_lines),
o AS (SELECT line_id, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS word
      FROM t WHERE len(toks) > 0)
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM o
"""

SINK_TEXT_LINES_SQL = f"""
SELECT '(' || word || ',' || CAST(count AS VARCHAR) || ')' AS line FROM ({WORD_COUNT_SQL})
"""

LINE_LENGTH_SQL = "SELECT line_id, CAST(length(value) AS INTEGER) AS length FROM sensor_lines"

EXPLODE_FIELDS_SQL = f"""
WITH t AS (SELECT line_id, {_FIELDS} AS f FROM sensor_lines)
SELECT line_id, CAST(unnest(range(len(f))) AS INTEGER) AS pos, unnest(f) AS field FROM t WHERE len(f) > 0
"""

FILTER_PREFIX_SQL = "SELECT line_id, value FROM sensor_lines WHERE starts_with(value, 'sensor_1')"

LINE_TRANSFORM_FANOUT_SQL = f"""
SELECT 'length' AS branch, line_id, CAST(NULL AS INTEGER) AS pos, CAST(NULL AS VARCHAR) AS value,
       CAST(length(value) AS INTEGER) AS n FROM sensor_lines
UNION ALL
SELECT 'field', line_id, pos, field, CAST(NULL AS INTEGER) FROM ({EXPLODE_FIELDS_SQL})
UNION ALL
SELECT 'prefix', line_id, CAST(NULL AS INTEGER), value, CAST(NULL AS INTEGER) FROM ({FILTER_PREFIX_SQL})
"""
