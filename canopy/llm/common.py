"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.session import scratch_path, shared_dir

# ASCII white space separates words everywhere in this package.
SPACES = " \t\n\x0b\f\r"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, into the shared checkpoint folder, and go on from there.

    The files outlive any executor, so work before this point is never repeated.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like ``cut``, but as compressed Parquet, which takes less room for texts."""
    path = scratch_path(df.sparkSession, "table")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Tables:
    """Intermediate tables in the shared folder, removed at the end of a ``with`` block.

    They are smaller than a checkpoint of the same rows, and gone sooner.
    """

    def __init__(self):
        self.paths: list[str] = []

    def __enter__(self) -> Tables:
        return self

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and go on from the written table."""
        path = scratch_path(df.sparkSession, "table")
        self.paths.append(path)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def __exit__(self, *error) -> None:
        for path in self.paths:
            store, folder = fs.FileSystem.from_uri(path)
            store.delete_dir(folder)


def words(text: Column) -> Column:
    """The words of a text, in order; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; 0 for null."""
    spaced = F.translate(F.coalesce(text, F.lit("")), SPACES[1:], " " * (len(SPACES) - 1))
    return F.regexp_count(spaced, F.lit("[^ ]+")).cast("long")


def have(df: DataFrame, *columns: str) -> None:
    """Refuse a table that lacks a column the operator reads."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def sized(table: DataFrame, entries: Column, most: int = 100_000) -> DataFrame:
    """``table``, marked for broadcast if its ``entries`` add up to ``most`` at most; larger ones are shuffled."""
    return F.broadcast(table) if (table.agg(F.sum(entries)).first()[0] or 0) <= most else table
