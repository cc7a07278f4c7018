"""Spark session settings and shared storage locations.

Jobs never pick a machine-local scratch folder: streaming checkpoints, sink
tables and lineage cuts go under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are written for: adaptive execution (partition
# coalescing and skew-join splitting at run time), UTC formatting of times and
# no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "logweave",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured with ``RECOMMENDED_CONF`` plus ``extra_conf``.

    ``master`` is left to ``spark-submit`` when None. ``shuffle_partitions``
    should be sized so one shuffle partition stays around 128-256 MB at the
    target data volume; AQE then coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Reads the session setting first, then the context's checkpoint folder.
    A local-mode session without one (a laptop or a test) gets a fresh
    temporary folder; on a cluster a missing setting is an error, since a
    machine-local folder is not visible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        root = tempfile.mkdtemp(prefix="logweave-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; give the session a shared folder "
            "for checkpoints and intermediate tables"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the checkpoint root, optionally made unique for this run."""
    segments = [checkpoint_root(spark), "logweave", *parts]
    if unique:
        segments.append(uuid.uuid4().hex)
    return "/".join(segments)
