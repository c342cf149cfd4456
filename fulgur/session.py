"""Session defaults and the shared scratch folder.

Jobs that cut lineage or write intermediate tables put them under the
folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that
setting is required; only a local session without it gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for epoch-millisecond arithmetic, AQE for
# runtime coalescing, skew splitting and join re-planning, and JSON objects that
# repeat a field name, of which the last value counts.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL settings the jobs assume."""
    for key, value in DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from the session (``spark.checkpoint.dir``).  When it is unset, a
    local session gets a new temporary folder; any other master must name a
    folder every executor can reach.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: give the session a folder that "
                "every executor can reach")
        root = tempfile.mkdtemp(prefix="fulgur-scratch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the scratch root for one run of a job."""
    return f"{scratch_root(spark)}/fulgur/{name}/{uuid.uuid4().hex}"
