"""Session settings and the shared output folder.

Jobs that write tables place them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach. Nothing here picks a
machine-local folder on a cluster: only a local-mode session without the setting
gets a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: AQE re-plans joins and coalesces partitions from
# runtime sizes, and splits skewed sort-merge partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "pitlane") -> SparkSession:
    """A local-mode session for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local session without one gets a fresh temporary one."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="pitlane-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def shared_output_root(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{base}/pitlane-output/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


# Bytes of input per initial shuffle partition; AQE coalesces small partitions and
# splits skewed ones at runtime, so erring high on the count is cheap.
BYTES_PER_SHUFFLE_PARTITION = 128 * 1024 * 1024
SCAN_SPLIT_BYTES = 256 * 1024 * 1024


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total on-disk size of ``paths`` (file-system metadata only, no data read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        if fs.exists(hp):
            total += fs.getContentSummary(hp).getLength()
    return total


def size_for_input(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """Sets shuffle width and scan split size for the input at ``paths``; returns the settings.

    Compressed Parquet expands several times in memory, so one shuffle partition
    per 128 MB on disk keeps each reduce task's share well inside executor memory
    (sorts and aggregates spill beyond that). Never fewer than twice the cores.
    """
    size = input_bytes(spark, paths)
    cores = spark.sparkContext.defaultParallelism
    partitions = max(2 * cores, -(-size // BYTES_PER_SHUFFLE_PARTITION))
    settings = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(SCAN_SPLIT_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(BYTES_PER_SHUFFLE_PARTITION),
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    return settings
