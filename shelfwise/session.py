"""Session settings and shared storage locations."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

Item = TypeVar("Item")
Made = TypeVar("Made")

# Settings every job relies on: UTC session clock, adaptive execution (runtime
# broadcast decisions, partition coalescing and skew-join splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming de-duplication keeps every key it has seen; RocksDB keeps that
    # state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

OUTPUT_CONF = "spark.shelfwise.output.dir"


def build_session(master: str | None = None, app: str = "shelfwise", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` entries win."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a folder every executor can reach")
        # A single-machine session without a setting: a fresh folder of our own.
        d = tempfile.mkdtemp(prefix="shelfwise-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Root folder for job outputs: ``spark.shelfwise.output.dir`` or a folder
    inside the shared checkpoint folder."""
    d = spark.conf.get(OUTPUT_CONF, None)
    return (d or checkpoint_dir(spark) + "/shelfwise-output").rstrip("/")


def side_by_side(job: Callable[[Item], Made], items: Iterable[Item], at_once: int = 4) -> list[Made]:
    """Run one Spark job per item, some at a time, so that small tables fill the
    gaps that large ones leave.  Results keep the items' order; the first
    failure is raised."""
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(job, items))
