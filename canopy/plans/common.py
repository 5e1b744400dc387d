"""Shared loading for jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from canopy.session import use_utc
from canopy.sources.tables import read_table


def load(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Pin UTC and scan the named tables under ``base_dir``."""
    use_utc(spark)
    return [read_table(spark, base_dir, n) for n in names]


def load_if_stored(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    """Scan of a table that a data folder may lack; None if it does."""
    try:
        return load(spark, base_dir, name)[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
