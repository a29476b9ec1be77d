"""Session settings and the shared work folder of streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def recommended_conf(shuffle_partitions: int = 200) -> dict[str, str]:
    """Settings the jobs are written for.

    * UTC session time zone: batch and window labels are epoch aligned.
    * AQE with partition coalescing and skew-join splitting: per-key skew
      (one account sends a tenth of all messages) is handled at run time.
    * Strict JSON parsing and partition overwrite modes are set per call,
      not globally.
    """
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }


def build_session(master: str | None = None, app_name: str = "rivulet",
                  shuffle_partitions: int = 200,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with :func:`recommended_conf` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = recommended_conf(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if not root:
        root = context_dir
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; streaming jobs keep their "
            "checkpoints and result tables under that shared folder")
    if not context_dir:
        # DataFrame.checkpoint() writes under the context's folder.
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/rivulet/{name}-{uuid.uuid4().hex[:12]}"


def persist_by_size(rows: DataFrame) -> DataFrame:
    """``rows.persist()`` in as many partitions as the size of ``rows`` asks for.

    Spark otherwise keeps every shuffle partition, so that each step on a few
    rows runs hundreds of tasks and each write makes hundreds of files.
    """
    conf, setting = rows.sparkSession.conf, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        return rows.persist()
    finally:
        conf.set(setting, before)


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Spark deletes its shuffle files at the end of each query in this block, not when the driver next collects garbage.

    For jobs of many steps that each store their result.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
