"""From raw documents to packed training sequences, in five stages.

Documents of low quality go first, then near copies, then documents that hold
benchmark items. Personal data in the rest is redacted, and what remains is
packed. Each stage is written as Parquet and read again by the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.decontamination import without_benchmark_copies
from clickflow.llm.jobs import GOOD_QUALITY, tokenizer_file
from clickflow.llm.near_duplicates import without_near_duplicates
from clickflow.llm.packing import pack_documents
from clickflow.llm.personal_data import redacted, train_span_model, with_personal_data
from clickflow.llm.quality import train_quality, with_quality
from clickflow.session import prepare, run_dir
from clickflow.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = train_quality(docs, read_table(prepare(spark), sf_dir, "labels"))
    scored = with_quality(docs, model, "_quality")
    return scored.where(F.col("_quality") >= GOOD_QUALITY).drop("_quality")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmark_copies(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redacted texts; ``n_chars`` follows them where the table has it."""
    found = with_personal_data(docs.withColumnsRenamed({"spans": "_own", "rule_spans": "_own_rule"}),
                               train_span_model(docs))
    clean = (found.withColumn("text", redacted("text", "spans")).drop("spans", "rule_spans")
             .withColumnsRenamed({"_own": "spans", "_own_rule": "rule_spans"}))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    # Workers still hold memory of the stages before, so they remember fewer words here.
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), cached_words=400_000)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark copies", drop_benchmark_copies),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    folder = run_dir(prepare(spark), "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{i}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
