"""Session helpers: shared scratch folders and a default local session."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for materialised intermediate data.

    It is the folder named by ``spark.checkpoint.dir``. On a local master with
    no such setting a fresh folder is made and registered, so tests and
    notebooks work out of the box; on a cluster the setting is required,
    because a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique sub-folder of the shared folder for one run of one job."""
    app = spark.sparkContext.applicationId or "app"
    return f"{shared_dir(spark)}/emporium/{app}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_session(app_name: str = "emporium", cores: int | None = None) -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on, no UI."""
    master = f"local[{cores}]" if cores else "local[*]"
    partitions = str(cores or os.cpu_count() or 8)
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", partitions)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def run_concurrently(steps: dict[str, Callable[[], object]], workers: int = 4) -> dict[str, object]:
    """Run independent steps, each submitting its own Spark jobs, from a small thread pool.

    Spark schedules jobs from several threads side by side, which keeps the
    cluster busy while one job waits on a small stage. The first exception is
    raised once the running steps have finished.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        return {name: f.result() for name, f in futures.items()}
