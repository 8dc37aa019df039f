"""Session helpers: the shared folder for checkpoints and written tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T, R = TypeVar("T"), TypeVar("R")

#: Jobs submitted at once by ``side_by_side``.
AT_ONCE = 4


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that need to cut lineage or write intermediate tables put them here, so an
    executor lost mid-job can be replaced without recomputing from the raw feeds.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder."""
    return f"{shared_dir(spark)}/shopstage/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run the block with another value of one session setting."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def side_by_side(spark: SparkSession, job: Callable[[T], R], items: Iterable[T]) -> list[R]:
    """``job`` of each item, a few at once, so that one's listings and last tasks don't leave the cluster idle.

    Results keep the order of ``items``; after a failure no further job starts."""
    with ThreadPoolExecutor(AT_ONCE) as pool:
        return list(pool.map(inheritable_thread_target(spark)(job), items))


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written once to a new folder under the shared folder and read from there."""
    path = fresh_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
