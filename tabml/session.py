"""Where jobs keep intermediate tables, exports and saved models.

Jobs never pick a machine-local folder: they write under the shared folder the
cluster names in ``spark.checkpoint.dir``, or under the SQL warehouse when it names
none.  Each call gets a fresh sub-folder, so concurrent jobs never collide and
nothing is ever overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder configured as ``spark.checkpoint.dir``, otherwise the SQL warehouse.

    Every executor can reach either, so results of one task can be read by another.
    """
    return next(path for path in (
        spark.conf.get("spark.checkpoint.dir", None),
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None),
        spark.sparkContext.getCheckpointDir(),
        spark.conf.get("spark.sql.warehouse.dir"),
    ) if path).rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the shared folder."""
    return f"{shared_dir(spark)}/tabml/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder if it has no directory yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/tabml/rdd-checkpoints")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that Spark would write it to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the plain files directly inside folder ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile())
