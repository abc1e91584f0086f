"""Word jobs over a feed of comma-separated lines: tokens, totals and running counts.

Lines split like ``String.split(",")``: trailing empty tokens are dropped
(``",,"`` gives none), an empty line gives one empty token, and leading or
inner empty tokens stay.  Tokens are not trimmed or case-folded; two words
are equal only when their code points are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.functions.text import split_fields, upper_full
from chronoweave.operators.scan import Prefix, ordered_scan
from chronoweave.sources.tables import load_table


def tokens(lines: DataFrame, line: str = "line", seq: str = "seq") -> DataFrame:
    """One row per token: ``seq``, ``pos`` (1-based) and ``token``."""
    return lines.select(F.col(seq), F.posexplode(split_fields(line)).alias("_pos", "token")).select(
        seq, (F.col("_pos") + 1).cast("int").alias("pos"), "token")


def word_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token of every line, with its line and position."""
    return tokens(load_table(spark, base_dir, "word_lines"))


# Java-style split in SQL: strip trailing commas, an all-comma line gives no token.
_TOKENS_SQL = """
t AS (
  SELECT seq, CAST(p AS INTEGER) AS pos, parts[p] AS token
  FROM (SELECT seq, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN CAST([] AS VARCHAR[])
                         ELSE string_split(rtrim(line, ','), ',') END AS parts FROM word_lines) s,
       range(1, len(parts) + 1) r(p))"""

WORD_TOKENS_SQL = f"WITH {_TOKENS_SQL} SELECT seq, pos, token FROM t"


def word_count_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each distinct word over all lines."""
    return word_tokens(spark, base_dir).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


WORD_COUNT_TOTALS_SQL = f"WITH {_TOKENS_SQL} SELECT token AS word, count(*) AS count FROM t GROUP BY token"


def word_count_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each token in (seq, pos) order, that word's running count so far.

    The running count is an ordered scan keyed by word, so a very frequent word
    spreads over many tasks instead of one.
    """
    return ordered_scan(word_tokens(spark, base_dir).withColumnRenamed("token", "word"), ["seq", "pos"],
                        [Prefix("running_count", "count")], keys=["word"]).select("seq", "pos", "word", "running_count")


WORD_COUNT_RUNNING_SQL = f"""
WITH {_TOKENS_SQL}
SELECT seq, pos, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS running_count
FROM t
"""


def map_upper_suffix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line upper-cased (full Unicode mapping) followed by the suffix 123."""
    lines = load_table(spark, base_dir, "word_lines")
    return lines.select("seq", F.concat(upper_full("line"), F.lit("123")).alias("value"))
