"""Where jobs keep their outputs: a folder under the cluster's shared checkpoint dir.

Jobs never pick a machine-local temporary folder. The shared folder is read
from the session (``spark.checkpoint.dir`` or the context's checkpoint dir);
callers can always pass an explicit output path instead.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "or pass an explicit output path"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path for a named job output under the shared folder."""
    return os.path.join(shared_dir(spark), "gridlens", *parts)


def _folder(spark: SparkSession, path: str):
    """The path's file system and its Hadoop path."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), p


def complete_parts(spark: SparkSession, path: str, kind: str) -> list[str]:
    """Folders ``<kind>=...`` under ``path`` whose write has ended, in order of name.

    A missing ``path`` has none; any other storage error is raised.
    """
    fs, p = _folder(spark, path)
    if not fs.exists(p):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
    done = spark._jvm.org.apache.hadoop.fs.Path
    return [f"{path}/{n}" for n in names if n.startswith(f"{kind}=") and fs.exists(done(f"{path}/{n}/_SUCCESS"))]


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether :func:`write_table` has completed a version of the table."""
    return bool(complete_parts(spark, path, "version"))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of a stored table."""
    versions = complete_parts(spark, path, "version")
    if not versions:
        raise FileNotFoundError(f"No stored table at {path}")
    return spark.read.parquet(versions[-1])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, rows_per_file: int | None = None) -> DataFrame:
    """Store ``df`` as the table's new version and return it as stored.

    Earlier versions stay as they are: a stop during the write leaves the last
    complete one in force, and tables read from them go on working. Versions no
    longer read can be deleted by whoever runs the store.

    A partitioned write is rebalanced on its partition columns first, so each
    partition value gets files of the advisory size (a large value is split over
    several tasks) instead of one small file from every task that holds it.

    ``rows_per_file`` bounds the rows of a file, for tables with very large rows.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write
    if rows_per_file:
        w = w.option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        w = w.partitionBy(*partition_by)
    version = f"{path}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    w.parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version).select(*df.columns)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Short hash of the files under ``paths``: their names, sizes and times of change."""
    found = []
    for path in paths:
        fs, p = _folder(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:16]


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark deletes what a job has shuffled as soon as the job ends.

    For jobs in several large steps that each store their result. A DataFrame
    that was run inside must not be run again itself; read what was stored.
    """
    option = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(option)
    spark.conf.set(option, True)
    try:
        yield
    finally:
        spark.conf.set(option, before)


def materialize(df: DataFrame, eager: bool = True) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=eager)
