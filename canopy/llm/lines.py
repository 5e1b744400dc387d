"""Delete runs of lines, and long single lines, that an earlier document, or an earlier part of it, already has.

The corpus is a sequence of line IDs. Its suffixes are ranked by prefix doubling:
the rank by ``2h`` lines comes from the ranks by ``h`` lines at a place and ``h``
lines later. A rank is the first place that has those lines, so equal ranks form
the intervals of suffixes with that long a common prefix, and a suffix whose rank
isn't its own place is a later copy. Suffixes with a rank of their own drop out,
which leaves little to rank after the first round. Ranks by the shortest run that
counts are enough: each line of a longer copy lies in a copy of that length too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.common import cut, have, read, word_count
from canopy.llm.quality import lines_with_words

MIN_LINES = 2
# A line of so many words counts as a run by itself.
LONG_LINE = 50


def _ranked(rows: DataFrame, *key: str, also: Sequence[str] = ()) -> DataFrame:
    """``(doc, at, rank)``, and the columns ``also``, of the rows whose key occurs twice or more; the rank is the key's first place."""
    first = rows.groupBy(*key).agg(F.min(F.struct("doc", "at")).alias("rank"), F.count("*").alias("n")).where("n > 1")
    return rows.join(first.drop("n"), list(key)).select("doc", "at", "rank", *also)


def later_copies(docs: DataFrame, min_lines: int = MIN_LINES, long_line: int = LONG_LINE) -> DataFrame:
    """``(doc, lines)``: for each document, the places of its lines that belong to a later copy.

    ``docs`` has ``doc`` and ``lines``, an array of the lines that aren't blank.
    """
    line = F.posexplode("lines").alias("at", "line")
    rows = docs.select("doc", line).select("doc", "at", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"), (word_count(F.col("line")) >= long_line).alias("long"))
    ranks, depth = cut(_ranked(rows, "a", "b", also=["long"])), 1
    is_later = F.col("rank") != F.struct("doc", "at")
    alone = ranks.where(F.col("long") & is_later).select("doc", "at")
    while depth < min_lines:
        step = min(depth, min_lines - depth)  # the last two stretches may overlap
        ahead = ranks.select("doc", (F.col("at") - step).alias("at"), F.col("rank").alias("next"))
        pairs = ranks.withColumnRenamed("rank", "own").join(ahead, ["doc", "at"])
        ranks, depth = cut(_ranked(pairs, "own", "next")), depth + step
    places = F.explode(F.sequence(F.col("at"), F.col("at") + min_lines - 1))
    return ranks.where(is_later).select("doc", places.alias("at")).unionByName(alone).groupBy("doc").agg(F.collect_set("at").alias("places"))


def without_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, long_line: int = LONG_LINE) -> DataFrame:
    """``docs`` with ``text`` cleaned, and ``n_lines`` and ``n_removed`` added.

    A run of at least ``min_lines`` lines, or one line of at least ``long_line``
    words, stays where it comes first, by doc_id (null first) and place, and goes
    everywhere else, within one document too.
    Blank lines don't count and don't break a run; a text that loses lines loses
    its blank lines as well. A text of copies alone becomes empty. Null texts have
    no lines and stay null. Equal rows count as one document. Existing columns
    with the names of new ones are replaced.
    """
    have(docs, "doc_id", "text")
    docs = docs.drop("n_lines", "n_removed")
    # The row travels as a struct, so no column of it can clash with those used here.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.struct("doc_id", F.xxhash64("text").alias("copy")).alias("doc"))
    later = later_copies(rows.select("doc", lines_with_words(F.col("row.text")).alias("lines")), min_lines, long_line)
    rows = rows.join(later, "doc", "left").withColumn("lines", lines_with_words(F.col("row.text")))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("places"))
    text = F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")
    removed = F.when(F.col("places").isNull(), 0).otherwise(F.size("places"))
    return rows.select(
        *[F.when(F.col("places").isNull(), F.col("row.text")).otherwise(text).alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns],
        F.size("lines").cast("long").alias("n_lines"), removed.cast("long").alias("n_removed"),
    )


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line runs that an earlier one has, and how many lines went."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_lines(docs)
