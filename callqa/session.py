"""Session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every callqa job benefits from: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, and skew handling splits hot keys
# (one agent may hold a large share of all calls).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streams that keep whole calls in their state need more room than an executor's memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Model replies sometimes repeat a key; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "callqa",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory. Jobs
    that persist tables or stream checkpoints put them under this folder so that a
    lost executor never takes written state with it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = None
    try:
        context = spark.sparkContext
        root = root or context.getCheckpointDir()
    except Exception:
        pass
    if not root and context is not None and context.master.startswith("local"):
        # A single-machine session (tests, local runs) has no cluster to share with:
        # give it a private folder of its own, as a test would.
        root = tempfile.mkdtemp(prefix="callqa-ckpt-")
        context.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir (or "
            "sparkContext.setCheckpointDir) to a folder every executor can reach.")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/callqa-work/{job}/{uuid.uuid4().hex}"


def run_time() -> _dt.datetime:
    """The run time stamp, fixed once per job run on the driver (UTC)."""
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
