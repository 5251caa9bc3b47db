"""Benchmark passages in training texts, edited copies included.

Word triples of the benchmark items are counted in the corpus, and the rarer
three quarters of each item's triples become its seeds, however often the item
itself was copied. Where a seed occurs in a document, the words around it are aligned
with the item by Smith-Waterman, so a copy with replaced, added or missing
words still scores nearly as high as the item aligned with itself.

Items are taken in blocks of bounded size, and only one block's seeds are sent
to the tasks at a time. Documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.words import PLAIN, sequence_hashes, word_hashes
from clickflow.llm.workers import sent_to_workers

SEED_WORDS = 3
# Alignment score over that of the item with itself from which a passage counts as a copy.
LEAST_SIMILARITY = 0.4
BLOCK_CHARS = 20_000_000

_SIEVE_BITS = np.uint64(22)


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of ``item`` in ``words``, and the place behind its end.

    An equal word gives 1, a different, missing or extra word takes 1.
    """
    place = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, dtype=np.int64)
    best, end = 0, 0
    for word in item:
        step = np.maximum(row - 1, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(words == word, 1, -1))
        row = np.maximum.accumulate(step + place) - place
        if (top := int(row.max())) > best:
            best, end = top, int(row.argmax())
    return best, end


class Items:
    """A block of benchmark items and the seeds that lead to them."""

    def __init__(self, ids: Sequence[int], texts: Sequence[str]) -> None:
        words, begins = word_hashes(texts, PLAIN)
        self.ids = list(ids)
        self.words = [words[a:b] for a, b in pairwise(begins)]
        self.grams = [np.unique(sequence_hashes(w, SEED_WORDS)) for w in self.words]
        self.use({g: [i for i, _ in found] for g, found in self._by_gram().items()})

    def _by_gram(self) -> dict[int, list[tuple[int, int]]]:
        found = defaultdict(list)
        for i, grams in enumerate(self.grams):
            for k, gram in enumerate(grams.tolist()):
                found[gram].append((i, k))
        return found

    def use(self, seeds: dict[int, list[int]]) -> None:
        self.seeds = seeds
        self.sieve = np.zeros(1 << int(_SIEVE_BITS), dtype=bool)
        self.sieve[np.array(list(seeds), dtype=np.uint64) >> (np.uint64(64) - _SIEVE_BITS)] = True

    def keep_rare(self, documents: dict[int, int]) -> None:
        """Keep as seeds the rarer three quarters of each item's grams by number of documents."""
        seeds = defaultdict(list)
        for i, grams in enumerate(self.grams):
            ranked = sorted(grams.tolist(), key=lambda g: (documents.get(g, 0), g))
            for gram in ranked[:(3 * len(ranked) + 3) // 4]:
                seeds[gram].append(i)
        self.use(dict(seeds))

    def hits(self, words: np.ndarray) -> list[tuple[int, int]]:
        """Places and grams of the seeds in a text."""
        grams = sequence_hashes(words, SEED_WORDS)
        likely = np.flatnonzero(self.sieve[grams >> (np.uint64(64) - _SIEVE_BITS)])
        return [(at, g) for at, g in zip(likely.tolist(), grams[likely].tolist()) if g in self.seeds]

    def copies(self, words: np.ndarray, least: float) -> list[tuple[int, float, int, int]]:
        """Items copied in a text: id, similarity, and the words from and to which."""
        places = defaultdict(list)
        for at, gram in self.hits(words):
            for i in self.seeds[gram]:
                places[i].append(at)
        found = []
        for i, at in places.items():
            item = self.words[i]
            reach, best = 2 * len(item), (0.0, 0, 0)
            # Seeds close together are parts of one passage.
            breaks = [0, *(k for k in range(1, len(at)) if at[k] - at[k - 1] > reach), len(at)]
            for a, b in pairwise(breaks):
                begin = max(0, at[a] - reach)
                passage = words[begin:at[b - 1] + SEED_WORDS + reach]
                score, end = align(item, passage)
                if score / len(item) > best[0]:
                    length = align(item[::-1], passage[:end][::-1])[1]
                    best = (score / len(item), begin + end - length, begin + end)
            if best[0] >= least:
                found.append((self.ids[i], *best))
        return found


def _blocks(docs: DataFrame, benchmark: DataFrame) -> Iterator[Items]:
    """Blocks of benchmark items with seeds chosen by their frequency in ``docs``."""
    items = benchmark.select("item_id", F.col("text").cast("string")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_CHARS) + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy(
            "item_id", "text").collect()
        found = Items([r["item_id"] for r in rows], [r["text"] for r in rows])
        if not found.seeds:
            continue
        sent = sent_to_workers(docs.sparkSession, found)

        def counted(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            documents: dict[int, int] = defaultdict(int)
            for batch in batches:
                for words in _texts(batch):
                    for gram in {g for _, g in sent().hits(words)}:
                        documents[gram] += 1
            yield pa.record_batch({
                "gram": pa.array(np.array(list(documents), dtype=np.uint64).view(np.int64)),
                "documents": pa.array(list(documents.values()), pa.int64())})

        counts = (docs.select(F.col("text").cast("string"))
                  .mapInArrow(counted, "gram long, documents long")
                  .groupBy("gram").agg(F.sum("documents").alias("documents")).collect())
        found.keep_rare({r["gram"] % (1 << 64): r["documents"] for r in counts})
        yield found


def _texts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Word hashes of each text of a batch."""
    column = batch["text"].cast(pa.binary())
    for at in range(0, len(column), 500):
        words, begins = word_hashes(column.slice(at, 500).to_pylist(), PLAIN)
        for a, b in pairwise(begins):
            yield words[a:b]


def benchmark_copies(docs: DataFrame, benchmark: DataFrame,
                     least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """Where ``docs`` (doc_id, text) hold items of ``benchmark`` (item_id, text).

    Returns one row per document row and item found in it: ``doc_id``,
    ``item_id``, ``similarity`` (0 to 1) and the words ``first_word`` to
    ``end_word`` of its best passage, counted from 0, end exclusive. Words are
    runs of anything but white space and ASCII punctuation; case is ignored.
    Documents without a copied item have no row. Null and blank texts match
    nothing; ids may be null; repeated rows each have theirs.
    """
    spark = docs.sparkSession
    schema = (f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(benchmark.dtypes)['item_id']}, "
              "similarity double, first_word long, end_word long")
    result = spark.createDataFrame([], schema)
    for items in _blocks(docs, benchmark):
        sent = sent_to_workers(spark, items)

        def found(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(i, *copy) for i, words in enumerate(_texts(batch))
                        for copy in sent().copies(words, least_similarity)]
                if rows:
                    at, item, similarity, first, end = zip(*rows)
                    yield pa.record_batch({
                        "doc_id": batch["doc_id"].take(pa.array(at)), "item_id": pa.array(item),
                        "similarity": pa.array(similarity, pa.float64()),
                        "first_word": pa.array(first, pa.int64()),
                        "end_word": pa.array(end, pa.int64())})

        result = result.union(docs.select("doc_id", F.col("text").cast("string"))
                              .mapInArrow(found, schema))
    return result


def without_benchmark_copies(docs: DataFrame, benchmark: DataFrame,
                             least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, all columns kept."""
    docs = docs.withColumn("text", F.col("text").cast("string"))
    kept = docs
    for items in _blocks(docs, benchmark):
        sent = sent_to_workers(docs.sparkSession, items)

        def clean(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(
                    [not sent().copies(words, least_similarity) for words in _texts(batch)],
                    pa.bool_()))

        kept = kept.mapInArrow(clean, docs.schema)
    return kept
