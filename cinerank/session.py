"""Session helpers: recommended settings, checkpoint folder and output folders.

Jobs never invent a machine-local folder on a cluster. Lineage is cut with
``DataFrame.checkpoint()`` or with tables written below the folder that the
cluster names in ``spark.checkpoint.dir``. Only a local-mode session without
that setting (tests, laptops) gets a fresh folder of its own.
"""

from __future__ import annotations

import gc
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

OUTPUT_DIR_CONF = "cinerank.output.dir"


def build_session(master: str | None = None, app_name: str = "cinerank",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings these jobs are tuned for.

    AQE sizes shuffles at run time (coalescing small partitions toward 256 MB
    and splitting skewed ones), and streaming state lives in RocksDB so
    per-key state can exceed executor memory. Leave ``shuffle_partitions``
    unset on a cluster so AQE starts from a generous count.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, read from the session.

    A cluster must name it in ``spark.checkpoint.dir``. A local session
    without that setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_value = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf_value:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        conf_value = tempfile.mkdtemp(prefix="cinerank-checkpoint-")
    sc.setCheckpointDir(conf_value)
    return sc.getCheckpointDir() or conf_value


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder (eagerly) and return it.

    Later stages read the checkpoint files, so a lost executor costs a
    re-read rather than a replay of the plan that produced them.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def release_unused(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and cached data that nothing refers to any more.

    It deletes them once the JVM has collected the objects that own them, which an
    idle driver may put off until the disks are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one written table or model.

    Tables go below ``cinerank.output.dir`` when set, else below the
    checkpoint folder. Each call returns a new, not yet existing path.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/cinerank-tables"
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can open a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
