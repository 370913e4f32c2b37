"""Session helpers: table loading and shared work folders.

Work folders for lineage cuts and written intermediate tables live under the
shared folder the cluster names in ``spark.checkpoint.dir``. On a local master
with no such setting, a fresh temporary folder is taken and registered, which
is what tests do; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

# Tables of a directory snapshot store, by name.
PROJECT_TABLES = (
    "snapshot_files",
    "snapshot_lines",
    "capture_lists",
    "capture_archives",
    "capture_calendars",
    "category_entries",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def recommended_conf() -> dict[str, str]:
    """Session settings the jobs are designed for (AQE with skew handling on)."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }


def _conf_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    Reads ``spark.checkpoint.dir``. When it is unset and the master is local,
    a new temporary folder is created and registered as the checkpoint folder.
    """
    value = _conf_checkpoint_dir(spark)
    if value:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(value)
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder the executors can reach"
        )
    path = tempfile.mkdtemp(prefix="rxcollate-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Uses a reliable checkpoint, so a lost executor does not lose the data.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def compact(df: DataFrame) -> DataFrame:
    """``df`` in four partitions per core at most, which are read one after the other without a
    shuffle: a small table that went through one would else cost a task and a file for every
    shuffle partition, however few rows these hold."""
    return df.coalesce(4 * df.sparkSession.sparkContext.defaultParallelism)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back, so that what is made of
    it reads only the columns it needs and computes nothing again."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet table, or return None when nothing has been written there."""
    try:
        df = spark.read.parquet(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException:
        return None
