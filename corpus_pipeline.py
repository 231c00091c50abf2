"""From raw documents to packed training sequences, in stages.

Each stage is a function of (spark, docs, data_dir). ``run`` stores what a
stage returns as Parquet in the session's shared folder and reads it back as
the next one's documents, so a lost executor never costs more than one stage.

Defined results: a document without text fails the quality rules; repeated rows
are copies of each other, of which one stays; an empty table gives an empty
result; columns besides ``doc_id`` and ``text`` are carried along up to the
packing, and none of them is needed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.decontamination import drop_contaminated
from gridlens.llm.packing import TOKENIZER_FILE, pack_documents
from gridlens.llm.privacy import redact_personal_data
from gridlens.llm.quality import passes_quality
from gridlens.llm.simhash import drop_near_duplicates
from gridlens.sources.workspace import output_path


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return docs.where(passes_quality(F.col("text")))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't repeat the benchmark's items."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind; a column n_chars follows the new text."""
    clean = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents with their token ids, and the training sequences they lie in."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), with_ids=True)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = output_path(spark, "corpus", uuid.uuid4().hex)
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
