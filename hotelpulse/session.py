"""Session settings and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that persist tables, stream checkpoints or sink output put them under
    this folder, so they survive the loss of any executor.  The setting is read
    from the session.  Only a local-mode session without the setting gets a
    fresh temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder "
                "before running jobs that write tables or checkpoints"
            )
        path = tempfile.mkdtemp(prefix="hotelpulse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under :func:`work_dir`."""
    return f"{work_dir(spark)}/hotelpulse/{name}/{uuid.uuid4().hex}"


def run_concurrently(tasks, max_workers: int = 4) -> list:
    """Run independent Spark actions from several driver threads; return their results in order.

    Each task is a no-argument callable that triggers its own job.  Spark
    schedules jobs from different threads side by side, so small independent
    writes fill the cluster instead of queueing one after another.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]
