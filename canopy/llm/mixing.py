"""Mix sources to target weights by word budgets.

Documents of a source come in the order of a hash key, which is random but the
same in every run. The source's budget is then a cut in the running total of
words along that order, after as many whole passes as the budget holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.llm.common import cut, have, read, sized, word_count

# Equal ranges of the hash key; only the range that a budget cuts is sorted.
RANGES = 4096
MAX_EPOCHS = 3


def word_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``, one row per source.

    Sources in code point order, null last, take the weights in turn and share
    the sum of all sizes by weight. A share stops at ``max_epochs`` times its
    source's size; what is left over goes to the other sources by weight. In the
    order of size per weight, the sources that stop come first, so two running
    totals tell which they are.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(max_epochs)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = sizes.withColumn("weight", weight).withColumn("cap", cap).withColumn(
        "rate",
        (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / F.sum("weight").over(rest),
    )
    # The first source whose share at its own rate fits below its cap sets the rate for all after it.
    fits = F.min(F.when(F.col("rate") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "source", "rate")))
    rows = rows.withColumn("level", fits.over(Window.partitionBy())["rate"])
    return rows.select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), seed: int = 42, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``(doc_id, size, source, source_size, target, times)`` per row: how often the mix takes each document.

    ``size`` counts words; a null text has none. ``times`` is the number of whole
    passes over the source that fit its target, and one more for documents ahead
    of the cut; the document at the cut is taken if at least half of it fits. A
    source's words so differ from its target by half a document at most.
    Documents without words cost nothing and go with their neighbours in the
    order. Null sources form one source. Rows that repeat a doc_id are separate
    documents: ties in the order are broken by size, and equal rows after that
    differ in nothing that is returned. Other columns are ignored.
    """
    have(docs, "doc_id", "text", "source")
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = cut(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key")))
    part = F.floor(F.col("key") / (2.0**64 / RANGES)).cast("int")
    ranges = rows.groupBy("source", part.alias("part")).agg(F.sum("size").alias("words"))
    targets = word_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1).cast("int")
    budget = F.when(F.col("source_size") > 0, F.col("target") - F.col("passes") * F.col("source_size")).otherwise(0.0)
    targets = cut(targets.withColumn("passes", passes).withColumn("budget", budget))
    # Per source: the range in which the budget ends, and the words in the ranges before it.
    ahead = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("r.source").eqNullSafe(F.col("t.source"))
    starts = ranges.withColumn("start", F.coalesce(F.sum("words").over(ahead), F.lit(0)))
    cuts = (
        starts.alias("r").join(targets.alias("t"), same).where("start <= budget")
        .groupBy("r.source").agg(F.max(F.struct("part", "start")).alias("at"))
        .select("source", F.col("at.part").alias("cut_part"), F.col("at.start").alias("cut_start"))
    )
    plan = sized(cut(targets.alias("t").join(cuts.alias("r"), same).select("t.*", "cut_part", "cut_start")), F.lit(1))
    rows = rows.alias("r").join(plan.alias("t"), same).select("r.*", "source_size", "target", "passes", "budget", "cut_part", "cut_start", part.alias("part"))
    out = ["doc_id", "size", "source", "source_size", "target"]
    whole = rows.where("part <> cut_part").select(*out, (F.col("passes") + (F.col("part") < F.col("cut_part")).cast("int")).alias("times"))
    along = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ends = F.col("cut_start") + F.coalesce(F.sum("size").over(along), F.lit(0)) + F.col("size") / 2
    at_cut = rows.where("part = cut_part").withColumn("more", ((ends <= F.col("budget")) & (F.col("budget") > 0)).cast("int"))
    return whole.unionByName(at_cut.select(*out, (F.col("passes") + F.col("more")).alias("times")))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), seed: int = 42, number: str | None = None) -> DataFrame:
    """``docs`` with every document as many times as the mix takes it; one taken zero times is left out.

    Rows that share a doc_id are each taken as often as the one taken most.
    ``number`` names a new column that counts a document's passes from 1.
    """
    times = mix(docs, weights, seed).groupBy("doc_id").agg(F.max("times").alias("n_times"))
    times = times.where("n_times > 0").withColumnRenamed("doc_id", "mixed_id")
    taken = docs.join(times, F.col("doc_id").eqNullSafe(F.col("mixed_id")))
    passes = F.explode(F.sequence(F.lit(1), "n_times")).alias("n_times")
    taken = taken.select(*[docs[c] for c in docs.columns], passes)
    return taken.withColumnRenamed("n_times", number) if number else taken.drop("n_times")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources with weights 1, 2, 3 in turn takes."""
    taken = (F.col("size") * F.col("times")).alias("taken")
    return mix(read(spark, folder, "documents")).select("doc_id", "size", "source", "source_size", "target", taken)
