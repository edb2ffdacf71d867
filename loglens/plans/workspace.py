"""Where jobs keep their own output, checkpoints and staging tables.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only when it is unset on a local-mode session
(tests, a laptop) is a fresh temporary folder created and set.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

#: Rows up to which a table of a few short columns is sent to every executor.
BROADCAST_ROWS = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="loglens-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh path for one run of ``job`` under the checkpoint folder; writers create it."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back.

    Later steps start from the files, so losing an executor repeats nothing
    that came before, and several readers don't compute it several times.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcast if it has at most ``limit`` rows, else as it is.

    The table should be stored or cheap, since it is counted here.  Unmarked,
    it joins by a shuffle, where adaptive execution splits skewed keys.
    """
    return F.broadcast(table) if table.count() <= limit else table
