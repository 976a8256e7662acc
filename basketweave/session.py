"""Session-level helpers: reliable checkpoints and scratch folders.

Level-wise mining reuses each level several times, so its plans would grow
without bound.  Every level is therefore written out with ``checkpoint()``
into the shared folder named by ``spark.checkpoint.dir``; that cuts the
lineage and survives the loss of an executor.  The folder is read from the
session and never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registered with the context.

    Taken from the context if already set, else from ``spark.checkpoint.dir``;
    if neither names one, a ``_checkpoints`` folder in the session's
    warehouse (``spark.sql.warehouse.dir``, shared storage on a cluster).
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getConf().get(CHECKPOINT_DIR_CONF, None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def save_counted(df: DataFrame, name: str = "table") -> tuple[DataFrame, int]:
    """Write ``df`` as a Parquet table under the checkpoint folder, in one job.

    Returns the table read back (no lineage, safe from executor loss) and
    its row count, observed while writing.
    """
    return LevelStore().save(df, name)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote in this run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


class LevelStore:
    """Keeps the intermediate tables of a multi-step job.

    Each table is written as Parquet under the checkpoint folder and read
    back: no lineage, so plans stay small, and an executor loss costs only a
    re-read.  :meth:`release` deletes the tables this store wrote, once the
    job's result has itself been written (as a stream does after each
    micro-batch); a store that is never released leaves them in place, since
    the frame it returned still reads them.
    """

    def __init__(self):
        self._paths: list[str] = []
        self._spark: SparkSession | None = None

    def save(self, df: DataFrame, name: str = "table") -> tuple[DataFrame, int]:
        spark = df.sparkSession
        path = scratch_path(spark, name)
        observation = Observation(f"{name}-{uuid.uuid4().hex}")
        df.observe(observation, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        self._paths.append(path)
        self._spark = spark
        return spark.read.parquet(path), int(observation.get["rows"])

    def release(self) -> None:
        for path in self._paths:
            delete_folder(self._spark, path)
        self._paths.clear()
