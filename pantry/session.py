"""Session settings the library relies on, and the shared work folder.

Jobs that write tables (loads, exports, fitted models, streaming progress) put them
under the folder the cluster names in ``spark.checkpoint.dir`` unless given a path.
That folder must be shared storage visible to every executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


# Constraint inference is exponential in the number of aliases over one wide text
# column (28 export fields split from one line); the loads switch it off while
# they run, which only skips inferring extra filters.
WIDE_PLAN_CONF = {"spark.sql.constraintPropagation.enabled": "false"}

# Once a step's table is written, nothing reads its shuffle files again.
STORED_STEP_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# The folder of every table that ``stored`` made, as long as the table is in use.
_step_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Apply ``conf`` to what runs inside, then restore the caller's settings."""
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def wide_plans(spark: SparkSession) -> AbstractContextManager[None]:
    """Run what is inside with ``WIDE_PLAN_CONF``."""
    return settings(spark, WIDE_PLAN_CONF)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Where none is configured, as in a local trial, a temporary folder takes its place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pantry-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str, unique: bool = False) -> str:
    """A folder ``name`` under the shared checkpoint folder (a fresh one when ``unique``)."""
    suffix = f"-{uuid.uuid4().hex[:12]}" if unique else ""
    return f"{checkpoint_root(spark)}/pantry/{name}{suffix}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back: lineage ends there.

    The shuffle files of the step are dropped as soon as the table is complete.
    """
    path = work_path(df.sparkSession, name, unique=True)
    with settings(df.sparkSession, STORED_STEP_CONF):
        df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _step_folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` made in this process and that no later step reads."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_step_folders.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at the configured checkpoint folder for ``DataFrame.checkpoint``."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
