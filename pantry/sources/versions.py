"""Tables that change in one step: readers see the old version or the new one, never a mixture.

New rows are written to a folder of their own.  Then one small file, ``commits/<number>``, lists the
folders that make up the new version; creating it fails if another writer took the number first.
The version with the highest number counts.  A run that stops before its commit leaves a folder that
nobody reads.  Old versions stay readable until the table's owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_version(spark: SparkSession, table: str) -> int:
    """Number of the table's current version, 0 before the first."""
    folder, files = _path(spark, f"{table}/commits")
    if not files.exists(folder):
        return 0
    names = [f.getPath().getName() for f in files.listStatus(folder)]
    return max((int(n) for n in names if n.isdigit()), default=0)


def _folders(spark: SparkSession, table: str, version: int) -> list[str]:
    return [row[0] for row in spark.read.text(f"{table}/commits/{version}").collect()] if version else []


def read_version(spark: SparkSession, table: str, schema: StructType,
                 version: int | None = None) -> DataFrame:
    """The given version of a table, by default the current one; empty before the first."""
    folders = _folders(spark, table, version or latest_version(spark, table))
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/{name}" for name in folders])


def _commit(rows: DataFrame, table: str, after: int, kept: list[str]) -> int:
    name = f"data-{uuid.uuid4().hex}"
    rows.write.parquet(f"{table}/{name}")
    commit, files = _path(rows.sparkSession, f"{table}/commits/{after + 1}")
    out = files.create(commit, False)
    out.write(bytearray("\n".join([*kept, name]).encode()))
    out.close()
    return after + 1


def replace_table(rows: DataFrame, table: str, after: int) -> int:
    """Make ``rows`` the version that follows ``after``, which they were computed from.

    Fails if another writer has committed a version since; the table then stays as it is.
    """
    return _commit(rows, table, after, [])


def append_to_table(rows: DataFrame, table: str, after: int) -> int:
    """As ``replace_table``, with the rows of version ``after`` kept before the new ones."""
    return _commit(rows, table, after, _folders(rows.sparkSession, table, after))
