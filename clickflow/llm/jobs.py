"""The corpus operators over the tables of one folder, one function per report.

Each function takes a session and a folder with ``documents``, ``labels``,
``benchmark`` and ``pages`` tables. Tokenizer files are read from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.decontamination import benchmark_copies
from clickflow.llm.lattice_model import text_probabilities
from clickflow.llm.near_duplicates import near_duplicate_components
from clickflow.llm.packing import pack_documents
from clickflow.llm.page_text import extract_main_text
from clickflow.llm.personal_data import RULES, train_span_model, with_personal_data
from clickflow.llm.quality import train_quality, with_quality
from clickflow.llm.repeated_lines import without_shared_lines
from clickflow.llm.toxicity import train_toxicity, with_toxicity
from clickflow.llm.whitening import fit_whitening, with_whitened
from clickflow.session import prepare
from clickflow.sources.tables import read_table

GOOD_QUALITY = 0.3
TOXIC = 0.7


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold_of(doc_id: Column | str, folds: int) -> Column:
    """A document's fold, from a checksum of its id as text."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = pack_documents(read_table(prepare(spark), root, "documents"),
                            tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from four folds of five."""
    docs = read_table(prepare(spark), root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels")
    model = train_quality(docs, labels.where(fold_of("doc_id", 5) != 0))
    return with_quality(docs, model).select(
        "doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def document_probability(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, learnt from four folds of five."""
    docs = read_table(prepare(spark), root, "documents")
    return text_probabilities(docs, fold_of("doc_id", 5) == 1, tokenizer_file("piece_bpe_32k.model"))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, exact or edited, and where."""
    return benchmark_copies(read_table(prepare(spark), root, "documents"),
                            read_table(spark, root, "benchmark"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learnt from two folds of three."""
    docs = read_table(prepare(spark), root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels")
    model = train_toxicity(docs, labels.where(fold_of("doc_id", 3) != 1))
    return with_toxicity(docs, model).select(
        "doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document, from word triples at 85 percent."""
    return near_duplicate_components(read_table(prepare(spark), root, "documents"),
                                     shingle_words=3, percent=85)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    texts = extract_main_text(read_table(prepare(spark), root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by rule and the places of all spans."""
    docs = read_table(prepare(spark), root, "documents").select("doc_id", "text")
    found = with_personal_data(docs, train_span_model(docs))

    def places(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("rule_spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in RULES],
                        F.sha2(places("rule_spans"), 256).alias("base_sha256"),
                        places("spans").alias("spans"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the four directions of greatest variance, one row for each."""
    vectors = read_table(prepare(spark), root, "embeddings").select("vec_id", "embedding")
    fit = fit_whitening(vectors, components=4)
    shares = [float(v) / fit.total_variance for v in fit.variances]
    return (with_whitened(vectors, fit)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"),
                    F.col("deviation").try_cast("long").alias("deviation"), F.col("value").alias("whitened"),
                    F.get(F.lit(shares).cast("array<double>"), F.col("place")).alias("explained"),
                    F.lit(fit.error).alias("identity_error")))


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's checksum without the lines that ten or more documents share."""
    docs = read_table(prepare(spark), root, "documents").select("doc_id", "text")
    return without_shared_lines(docs, min_docs=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
