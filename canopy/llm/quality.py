"""Rules on a document's own text and on lines that its source repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.common import SPACES, cut, have, read, sized, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
# A line is boilerplate in over so many of a source's distinct documents, however large the source.
MAX_LINE_DOCS = 10


def _let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), then)[0]


def repeated_window_words(ws: Column, size: int = 3) -> Column:
    """Number of words inside a window of ``size`` words that the text holds twice or more.

    In a text with equal windows, these are sorted by hash with their places, so
    equal ones are neighbours; of the places that have an equal neighbour, each
    adds the words up to the next.
    """
    def count(w: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(w) - size)
        hashes = F.transform(places, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))
        placed = lambda h: F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))
        return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_let(F.sort_array(placed(h)), again)))

    def again(s: Column) -> Column:
        same = lambda x, y: F.coalesce(x["h"] == y["h"], F.lit(False))
        twice = F.filter(s, lambda x, j: same(x, F.get(s, j - 1)) | same(x, F.get(s, j + 1)))
        return _let(F.sort_array(F.transform(twice, lambda x: x["i"])), covered)

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, j: F.least(F.coalesce(F.get(p, j + 1) - x, F.lit(size)), F.lit(size)))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    return F.when(F.size(ws) > size, _let(ws, count)).otherwise(0).cast("long")


def lines_with_words(text: Column) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.rlike(x, F.lit(r"[^ \t\x0B\f\r]")))


def text_measures(text: Column) -> Column:
    """Struct of counts over one text: words, their characters, symbols, repeated lines and repeated words."""
    full = F.coalesce(text, F.lit(""))
    measure = lambda ws, lines: F.struct(
        F.size(ws).cast("long").alias("n_words"),
        F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
        F.regexp_count(full, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_window_words(ws).alias("n_repeat_words"),
    )
    return _let(words(text), lambda ws: _let(lines_with_words(text), lambda lines: measure(ws, lines)))


def _line_key(line: Column) -> Column:
    """Hash of a line without case and outer white space."""
    return F.xxhash64(F.lower(F.trim(line, F.lit(SPACES))))


def common_lines(docs: DataFrame) -> DataFrame:
    """Per document, the lines to drop because its source repeats them: ``(source, doc_id, copy, common)``.

    ``copy`` is the text's hash and ``common`` lists hashes of lines, at most those
    of the document. A line is common in over ``MAX_LINE_DOCS`` documents of the
    source; exact copies of a document count once. The smallest doc_id that has
    the line keeps it.
    """
    keys = F.array_distinct(F.transform(lines_with_words(F.col("text")), _line_key))
    rows = docs.select("source", "doc_id", F.xxhash64("text").alias("copy"), F.explode(keys).alias("line"))
    copies = rows.groupBy("source", "line", "copy").agg(F.min("doc_id").alias("first_id"))
    lines = copies.groupBy("source", "line").agg(F.count("*").alias("n"), F.min("first_id").alias("first_id")).where(F.col("n") > MAX_LINE_DOCS)
    lines = sized(cut(lines.select(F.col("source").alias("of"), F.col("line").alias("key"), "first_id")), F.lit(1))
    own = rows.join(lines, F.col("source").eqNullSafe(F.col("of")) & (F.col("line") == F.col("key")))
    own = own.where(~F.col("first_id").eqNullSafe(F.col("doc_id")))
    return own.groupBy("source", "doc_id", "copy").agg(F.collect_set("line").alias("common"))


def judge(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures of each text, ``clean_text``, ``base_failed`` and ``kept``.

    ``clean_text`` lacks the lines that over ``MAX_LINE_DOCS`` distinct documents of
    the source share; the earliest document with a line keeps it, so no content is
    lost from the corpus. ``base_failed`` means under ``MIN_WORDS``
    words, or over ``MAX_REPEAT_PERCENT`` percent of them in repeated windows. A
    document is kept if it passes that and still has ``MIN_WORDS`` words without
    its common lines. A null text has no words and fails. Null sources are one
    source. Rows are judged one by one, so repeated ones get equal verdicts.
    Existing columns with the names of new ones are replaced.
    """
    have(docs, "doc_id", "text", "source")
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text", "base_failed", "kept"]
    docs = docs.drop(*new)
    common = sized(cut(common_lines(docs)), F.size("common")).select(F.struct("source", "doc_id", "copy").alias("of"), "common")
    # All that verdicts need is taken from the text here, so that it only travels if the clean text is asked for.
    lines = F.transform(lines_with_words(F.col("text")), lambda x: F.struct(_line_key(x).alias("key"), F.size(words(x)).alias("n")))
    rows = docs.select("*", text_measures(F.col("text")).alias("m"), lines.alias("lines"), F.struct("source", "doc_id", F.xxhash64("text").alias("copy")).alias("self"))
    rows = rows.join(common, F.col("self").eqNullSafe(F.col("of")), "left")
    is_common = lambda key: F.array_contains("common", key)
    clean = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~is_common(_line_key(line))), "\n")
    clean = F.when(F.col("common").isNull(), F.col("text")).otherwise(clean)
    gone = F.aggregate("lines", F.lit(0), lambda n, x: n + F.when(is_common(x["key"]), x["n"]).otherwise(0))
    rows = rows.select(*docs.columns, "m.*", clean.alias("clean_text"), gone.alias("gone"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("n_words") - F.col("gone") >= MIN_WORDS)).drop("gone")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and verdict of every document."""
    return judge(read(spark, folder, "documents")).drop("text", "clean_text", "lang", "source", "n_chars")
