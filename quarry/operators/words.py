"""Word tokens and word counts of free text.

Tokens come from splitting at every single U+0020 space: case, punctuation, tabs
and CR stay inside tokens, and leading, trailing or adjacent spaces give empty
tokens, which count like any other word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.tokens import space_split
from quarry.session import saved


def explode_words(lines: DataFrame, line: str = "line", id_col: str = "line_id") -> DataFrame:
    """(line_id, pos, word): one row per token of each non-null line."""
    return (lines.where(F.col(line).isNotNull())
            .select(id_col, F.posexplode(space_split(line)).alias("pos", "word")))


def word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """(word, count) over all tokens of the non-null lines.

    Counting is partial per task before the shuffle, so a very frequent word sends
    one row per task.
    """
    words = lines.where(F.col(line).isNotNull()).select(
        F.explode(space_split(line)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def search_index(lines: DataFrame, work: str) -> DataFrame:
    """Which files hold a word, how often, from which line, and how much it sets them apart.

    Returns word, file, occurrences, first_line_no, files (that hold the word) and weight =
    occurrences x ln(all files / files). The counts per word and file are written once to
    the new folder ``work``; a word in very many files is joined to one row, not gathered.
    """
    lines = lines.where(F.col("line").isNotNull())
    all_files = lines.select(F.count_distinct("file")).scalar()
    counts = saved(lines.select("file", "line_no", F.explode(space_split("line")).alias("word"))
                   .groupBy("word", "file").agg(F.count("*").alias("occurrences"),
                                                F.min("line_no").alias("first_line_no")), work)
    files = counts.groupBy("word").agg(F.count("*").alias("files"))
    weight = F.col("occurrences") * F.ln(all_files / F.col("files"))
    return counts.join(files, "word").select("word", "file", "occurrences", "first_line_no",
                                             "files", weight.alias("weight"))


# DuckDB SQL stating the expected rows over the view text_lines.
TOKENS_OF_TEXT_LINES_SQL = """
SELECT line_id, CAST(u.pos - 1 AS INTEGER) AS pos, u.word
FROM text_lines,
     LATERAL (SELECT unnest(string_split(line, ' ')) AS word,
                     generate_subscripts(string_split(line, ' '), 1) AS pos) u
WHERE line IS NOT NULL"""

WORD_COUNTS_OF_TEXT_LINES_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines WHERE line IS NOT NULL)
GROUP BY word"""

SEARCH_INDEX_SQL = """
WITH tokens AS (SELECT file, line_no, unnest(string_split(line, ' ')) AS word
                FROM text_lines WHERE line IS NOT NULL),
counts AS (SELECT word, file, count(*) AS occurrences, min(line_no) AS first_line_no
           FROM tokens GROUP BY word, file)
SELECT *, count(*) OVER (PARTITION BY word) AS files,
       occurrences * ln((SELECT count(DISTINCT file) FROM tokens) / count(*) OVER (PARTITION BY word))
         AS weight
FROM counts"""
