"""Session helpers: shared scratch space and recommended settings."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

#: Settings the jobs rely on.  A UTC session zone keeps timestamp parsing and
#: the cast to ``timestamp_ntz`` free of daylight-saving gaps; adaptive execution
#: re-plans joins and splits skewed partitions at run time.  The Java runtime never
#: compiles methods of more than 8,000 bytes, so rows with many cleaned columns are
#: better worked on by several smaller ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings in :data:`RECOMMENDED_CONF` on ``spark``."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Reliable checkpoints and intermediate tables go there so that a lost
    executor never loses the only copy of a stage's output.  Raises if the
    session names no such folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path below the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/starloom-{label}-{uuid.uuid4().hex[:12]}"


def run_concurrently(steps: Sequence[Callable[[], object]], max_workers: int = 8) -> list[object]:
    """Run independent steps that each submit Spark jobs, from parallel threads.

    Spark schedules jobs from several threads of one application side by
    side, so small independent jobs overlap instead of waiting in line.  The
    first failure is raised after all steps finish.
    """
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
