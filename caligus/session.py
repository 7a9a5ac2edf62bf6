"""Session helpers: the shared work folder and lineage cuts.

Jobs that write tables (admitted submissions, fetched contents, results, ledger) put them
under the folder the cluster names in ``spark.checkpoint.dir``, which must be shared storage
on a cluster. Only a local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set for local sessions if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    app = sc.applicationId
    if app not in _LOCAL_DIRS:
        _LOCAL_DIRS[app] = tempfile.mkdtemp(prefix="caligus-")
        sc.setCheckpointDir(_LOCAL_DIRS[app] + "/checkpoints")
    return _LOCAL_DIRS[app]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for the named output under the shared root."""
    return "/".join([checkpoint_root(spark), "caligus", *parts])


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root, for one run of one job."""
    return work_dir(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` once as a Parquet table in the shared folder and read it back.

    Later stages, several sinks and task retries after an executor loss all start from the
    written table, so expensive stages (model fits) never run twice.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
