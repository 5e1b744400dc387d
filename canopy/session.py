"""Session settings and shared scratch space.

Jobs run with the session time zone pinned to UTC, because every bucket and
calendar rule in this library is defined on UTC. Jobs that must write
intermediate tables put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``); only a local session without one gets a fresh
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Hold a session setting at ``value`` for the jobs inside; the former value returns after them."""
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local
    session without either gets a new folder, which is also registered as the
    checkpoint folder. A cluster session without one is a configuration error,
    since a machine-local folder would not survive the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="canopy-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder, for one run's outputs."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
