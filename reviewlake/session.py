"""Spark session settings and the shared work folder.

Jobs that cut lineage, keep stream checkpoints or publish intermediate tables
write under the folder named by ``spark.checkpoint.dir``. On a cluster that
folder must be shared storage (HDFS, object store); the library never falls
back to a machine-local folder there. Only a local-mode session without the
setting (tests, a laptop) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: adaptive execution for runtime re-planning
#: (partition coalescing, skew-join splitting, broadcast conversion after the
#: real size is known) and UTC so dates derived from timestamps never depend
#: on the machine's zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "reviewlake",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled"):
        spark.conf.set(key, conf[key])
    return spark


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). When
    it is unset and the session runs in local mode, a fresh temporary folder is
    created and registered; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running reviewlake jobs")
    root = tempfile.mkdtemp(prefix="reviewlake-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/reviewlake/{job}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """Materialize ``df`` into the shared checkpoint folder and cut its
    lineage (a reliable checkpoint survives the loss of executors)."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
