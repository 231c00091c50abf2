"""Tables that streaming jobs keep: one part for each micro-batch, combined on reading.

A micro-batch only ever writes its own part. After a stop in mid-write the part
is incomplete and left out by readers, and the restarted job runs the same
batch again and replaces it; no other part is touched. The cost of a batch thus
follows its own rows, however large the table is.

Old parts can be merged from time to time. A merged part names the last batch
it holds, and readers leave out every part up to that batch, so they see either
the merged part or the ones it was made of, never both.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.sources.workspace import complete_parts


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's rows, replacing what an earlier try of the same batch left."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id:010d}")


def _last_batch(part: str) -> int:
    """The number in a part's name: its batch, or the last one merged into it."""
    return int(part.rsplit("=", 1)[1].split("-")[0])


def _current_parts(spark: SparkSession, path: str) -> list[str]:
    """The latest merged part, if any, and the batches after it."""
    merged = complete_parts(spark, f"{path}/merged", "batch")[-1:]
    last = merged[0].rsplit("/", 1)[1].split("-")[0] if merged else ""
    return merged + [p for p in complete_parts(spark, path, "batch") if p.rsplit("/", 1)[1] > last]


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows stored so far, with the number of their part in the column ``batch``."""
    parts = _current_parts(spark, path)
    if not parts:
        raise FileNotFoundError(f"No stored batches at {path}")
    read = [spark.read.parquet(p).withColumn("batch", F.lit(_last_batch(p)).cast("bigint")) for p in parts[:1] if "/merged/" in p]
    rest = parts[len(read) :]
    if rest:
        rows = spark.read.option("basePath", path).parquet(*rest)
        read.append(rows.withColumn("batch", F.col("batch").cast("bigint")))
    return read[0] if len(read) == 1 else read[0].unionByName(read[1])


def merge_batches(
    spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], keep_latest: int = 10
) -> int:
    """Store all but the latest parts as one, put together by ``merge``; returns how many parts it took in.

    ``merge`` gets the parts' rows without their batch numbers and returns rows
    of the same columns that stand for the same readings. The old parts stay
    where they are, for readers that opened them; they are no longer read.
    A stop in mid-write leaves the table as it was.
    """
    parts = _current_parts(spark, path)
    old = parts[: max(0, len(parts) - keep_latest)]
    if len(old) < 2:
        return 0
    last = _last_batch(old[-1])
    rows = read_batches(spark, path).where(F.col("batch") <= last).drop("batch")
    merge(rows).write.parquet(f"{path}/merged/batch={last:010d}-{uuid.uuid4().hex[:8]}")
    return len(old)


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """For each key, the row that the last batch with that key stored."""
    rows = read_batches(spark, path)
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    newest = F.max_by(F.struct(*values), F.col("batch")).alias("row")
    return rows.groupBy(*keys).agg(newest).select(*keys, "row.*").select(*(c for c in rows.columns if c != "batch"))
