"""From raw documents to token IDs: filter, deduplicate, mix and encode a corpus.

Each stage takes ``(spark, docs, folder)`` and works on all that the one before
kept. All but the last return the columns of the documents; the mix adds ``pass``,
which numbers the times it takes a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.llm import lines, mixing, pieces, quality, simhash
from canopy.llm.common import read
from canopy.session import scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without lines that their source repeats everywhere."""
    kept = quality.judge(docs).where("kept").withColumn("text", quality.F.col("clean_text"))
    return kept.select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the line runs and long lines that an earlier one has; one of copies alone keeps an empty text."""
    return lines.without_repeated_lines(docs).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=2)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs, number="pass")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece IDs of each document, other ones in each pass over it."""
    return pieces.encode(docs.select("doc_id", "source", "pass", "text"), by=["doc_id", "pass"]).drop("text")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_dedup),
    ("source mix", source_mix),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over a folder's documents; what each returns is stored in the shared folder and read again."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.lower().replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
