"""Scans that look for more than one task can hold, one part at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.columns import fresh_name
from gridlens.sources.workspace import materialize


def with_found_parts(docs: DataFrame, text_col: str, scans: Iterable[Column], is_hit: Callable[[Column], Column], into: str) -> DataFrame:
    """``docs`` with an array column ``into``: what each of ``scans`` found in the text, NULL if nothing.

    Each scan is a job of its own over the texts, so a task holds the search
    data of one scan only. Results are stored once for each distinct text that
    has any, and joined back by the text's digest.
    """
    digest = F.md5(F.col(text_col).cast("binary"))
    stored = []
    for scan in scans:
        found = docs.where(F.col(text_col).isNotNull()).select(digest.alias("digest"), scan.alias("part"))
        stored.append(materialize(found.where(is_hit(F.col("part"))).dropDuplicates(["digest"])))
    key = fresh_name(docs, "digest_")
    parts = reduce(DataFrame.unionByName, stored).groupBy(F.col("digest").alias(key)).agg(F.collect_list("part").alias(into))
    return docs.withColumn(key, digest).join(parts, key, "left").select(*docs.columns, into)
