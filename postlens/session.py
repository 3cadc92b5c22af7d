"""Session settings and the shared work folder used for lineage cuts and job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock, adaptive re-planning with skew-join splitting,
# scans split every 16 MB, and shuffle partitions coalesced at run time towards 16 MB each, so a generous
# spark.sql.shuffle.partitions (sized for the largest stage) never leaves tiny tasks behind.
# Ids and scores take over ten times their shuffled size once a task sorts them, so that 128 MB
# of them would fill an executor.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (one entry per post id for the first-fetch dedup) lives in RocksDB on
    # local disk rather than the executor heap; changelog checkpoints upload only what changed.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Merging can't divide a partition, so batch shuffles start with at least this many, however few are configured.
LEAST_SHUFFLE_PARTITIONS = 1000


def build_session(master: str | None = None, app_name: str = "postlens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    settings.setdefault("spark.ui.enabled", "false")
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session (UTC, adaptive execution)."""
    partitions = max(LEAST_SHUFFLE_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    settings = SESSION_DEFAULTS | {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions)}
    for key, value in settings.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            pass


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must point at shared storage. Only a local session without the
    setting gets a fresh folder of its own, which is then registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="postlens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_root(spark: SparkSession) -> str:
    """Folder for tables written by the jobs: ``postlens.work.dir`` or the checkpoint folder."""
    root = spark.conf.get("postlens.work.dir", None)
    if root:
        return root.rstrip("/")
    base = checkpoint_root(spark).rstrip("/")
    return f"{base}/postlens-work"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever storage the path names."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the checkpoint folder (reliable, survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
