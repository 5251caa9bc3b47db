"""Near-duplicate documents: circulant MinHash, banding, exact Jaccard, components.

A document is the set of its distinct word shingles. All signature coordinates
come from two permutations of a large universe: one scatters the shingles, and
circular shifts of the other rank them, so coordinate ``k`` of a document is
the least rank under shift ``k``. Equal bands of coordinates only propose
candidates; a link needs the exact similarity of the full sets.

How large groups stay spread out: documents with the same set are one class,
represented by its smallest id, so thousands of copies cost one comparison
partner. Candidate classes are gathered into clusters by shared bands, and a
cluster is compared in blocks of bounded size, one task row group per pair of
blocks. Each comparison returns at most one link per class, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.words import mix, sequence_hashes, word_hashes
from clickflow.llm.workers import once_per_process
from clickflow.operators.graph import connected_components
from clickflow.session import stage
from clickflow.sources.topics import bounded_broadcast

UNIVERSE = 1 << 22
ROWS = 7
BANDS = 48
# Shingles compared in one block; a document counts as at least this many.
BLOCK_SHINGLES = 200_000
LEAST_WEIGHT = 128
# Up to so many document ids (8 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_IDS = 4_000_000


def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and every circular shift of the ranking one."""
    def make() -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(20)
        width = ROWS * BANDS
        scatter = np.arange(UNIVERSE, dtype=np.uint32)
        ranks = np.arange(UNIVERSE + width - 1, dtype=np.uint32)
        rng.shuffle(scatter)
        rng.shuffle(ranks[:UNIVERSE])
        ranks[UNIVERSE:] = ranks[:width - 1]
        return scatter, np.lib.stride_tricks.sliding_window_view(ranks, width)

    return once_per_process("circulant permutations", make)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash signature of a non-empty array of shingle hashes."""
    scatter, shifts = _permutations()
    places = scatter[shingles & np.uint64(UNIVERSE - 1)]
    least = np.full(ROWS * BANDS, UNIVERSE, dtype=np.uint32)
    for at in range(0, len(places), 512):
        np.minimum(least, shifts[places[at:at + 512]].min(axis=0), out=least)
    return least


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each signature row."""
    parts = signatures.reshape(len(signatures), BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for i in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return keys.view(np.int64)


def shingle_sets(texts: list, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, begins = word_hashes(texts)
    return [np.unique(sequence_hashes(words[a:b], size))
            for a, b in zip(begins[:-1], begins[1:])]


def _signed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            sets = shingle_sets(part["text"].cast(pa.binary()).to_pylist(), size)
            filled = [i for i, s in enumerate(sets) if len(s)]
            bands: list = [None] * len(sets)
            if filled:
                keys = band_keys(np.stack([signature(sets[i]) for i in filled]))
                for i, row in zip(filled, keys):
                    bands[i] = row
            yield pa.record_batch({
                "doc_id": part["doc_id"],
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_key": pa.array([hashlib.md5(s.tobytes()).digest() if len(s) else None
                                     for s in sets], pa.binary()),
                "bands": pa.array(bands, pa.list_(pa.int64()))})


def _links(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray,
           percent: int) -> list[tuple[int, int]]:
    """Links between ``left`` and ``right`` members that join them into components.

    Of the pairs whose sets reach the similarity, only those are returned that
    connect members not connected yet.
    """
    sizes = np.array([len(s) for s in sets])
    members = np.repeat(np.arange(len(sets)), sizes)
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    renumbered = np.cumsum(shared) - 1
    keep = shared[codes]
    codes, members = renumbered[codes[keep]], members[keep]
    order = np.argsort(codes, kind="stable")
    codes, members = codes[order], members[order]
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    width = max(64, 1_000_000 // len(sets))
    for at in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(codes, [at, at + width])
        present = np.zeros((len(sets), width), dtype=np.float32)
        present[members[a:b], codes[a:b] - at] = 1
        common += present[left] @ present[right].T
    parent = np.arange(len(sets))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    found = []
    for a, row in zip(left.tolist(), common):
        both = row.astype(np.int64)
        for b in right[100 * both >= percent * (sizes[a] + sizes[right] - both)].tolist():
            x, y = root(a), root(b)
            if x != y:
                parent[x] = y
                found.append((a, b))
    return found


def _compared(batches: Iterator[pa.RecordBatch], size: int, percent: int,
              ) -> Iterator[pa.RecordBatch]:
    """Links of each group of rows with equal (cluster, one, other), which arrive together."""
    def links(rows: list[tuple]) -> pa.RecordBatch:
        one, other = rows[0][0][1:]
        sets = shingle_sets([r[3] for r in rows], size)
        blocks = np.array([r[2] for r in rows])
        found = _links(sets, np.flatnonzero(blocks == one), np.flatnonzero(blocks == other),
                       percent)
        pairs = [(rows[a][1], rows[b][1]) for a, b in found]
        return pa.record_batch({"a": pa.array([min(p) for p in pairs], pa.int64()),
                                "b": pa.array([max(p) for p in pairs], pa.int64())})

    held: list[tuple] = []
    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        rows = zip(zip(*(batch[c].to_pylist() for c in ("cluster", "one", "other"))),
                   batch["rep"].to_pylist(), batch["block"].to_pylist(), texts)
        for group, rep, block, text in rows:
            if held and held[0][0] != group:
                yield links(held)
                held = []
            held.append((group, rep, block, text.as_py()))
    if held:
        yield links(held)


def near_duplicate_components(docs: DataFrame, shingle_words: int = 5,
                              percent: int = 80) -> DataFrame:
    """Components of documents linked by the Jaccard similarity of their shingle sets.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` reachable over links, itself
    included) and ``kept`` (whether it is that document). Two documents are
    linked when 100 * intersection >= ``percent`` * union.

    A null or blank text has no shingles and no links. A text with fewer words
    than a shingle has its whole word sequence as its one shingle. Rows that
    repeat a ``doc_id`` are one document. A row without ``doc_id`` cannot be
    linked: its ``component_id`` is null and it is kept. An empty table gives
    an empty result.

    At a similarity of 0.8 a pair of documents shares no band, and so is
    missed, about once in 80,000 pairs; at 0.85 once in 100 million.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = stage(docs.mapInArrow(
        lambda batches: _signed(batches, shingle_words),
        "doc_id long, n_shingles long, set_key binary, bands array<long>"), "minhash")
    classes = stage(signed.where("set_key is not null and doc_id is not null")
                    .groupBy("set_key")
                    .agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n"),
                         F.first("bands").alias("bands")), "minhash-classes")

    # Bands that at least two classes share.
    banded = classes.select("rep", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.min("rep").alias("low"), F.max("rep").alias("high"))
              .where("low < high").select("band"))
    clusters = connected_components(banded.join(shared, "band"), "rep", "band")

    # Blocks of bounded size within each cluster, each pair of blocks once.
    weighed = stage(clusters.join(classes.select("rep", "n", "set_key"), "rep")
                    .select("rep", F.col("component").alias("cluster"),
                            F.greatest("n", F.lit(LEAST_WEIGHT)).alias("weight")), "minhash-weighed")
    totals = (weighed.groupBy("cluster")
              .agg(F.ceil(F.sum("weight") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (weighed.join(totals, "cluster")
              .withColumn("block", F.pmod(F.xxhash64("rep"), "blocks").cast("int"))
              .select("cluster", "rep", "block", other.alias("with"))
              .select("cluster", "rep", "block", F.least("block", "with").alias("one"),
                      F.greatest("block", "with").alias("other")))
    texts = docs.join(bounded_broadcast(weighed.select(F.col("rep").alias("doc_id")), BROADCAST_IDS), "doc_id")
    group = ["cluster", "one", "other"]
    verified = stage(
        placed.join(texts, placed["rep"] == texts["doc_id"]).drop("doc_id")
        .repartition(*group).sortWithinPartitions(*group, "rep")
        .mapInArrow(lambda batches: _compared(batches, shingle_words, percent), "a long, b long"),
        "minhash-links")

    # Classes meet over links, and over ids that occur with several texts.
    named = signed.where("doc_id is not null").join(classes.select("set_key", "rep"), "set_key")
    repeated = (named.groupBy("doc_id").agg(F.min("rep").alias("a"), F.max("rep").alias("b"))
                .where("a < b").select("a", "b"))
    links = verified.union(repeated)
    joined = connected_components(
        links.select(F.col("a").alias("rep"), F.col("a").alias("via"))
        .union(links.select(F.col("b").alias("rep"), F.col("a").alias("via"))), "rep", "via")
    members = classes.select("set_key", "rep").join(joined, "rep", "left").select(
        "set_key", F.coalesce("component", "rep").alias("component"))
    return (signed.drop("bands").join(stage(members, "minhash-members"), "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"),
                                           F.lit(True))))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5,
                            percent: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate component, all columns kept.

    The document with the smallest id stays; of rows that repeat its id, one
    stays. Rows without an id stay. Links are those of
    ``near_duplicate_components``.
    """
    found = stage(near_duplicate_components(docs, shingle_words, percent)
                  .where("doc_id is not null").select("doc_id", "kept"), "near-duplicates")
    copies = bounded_broadcast(found.where("not kept").select("doc_id").distinct(), BROADCAST_IDS)
    repeated = bounded_broadcast(found.where("kept").groupBy("doc_id").count().where("count > 1")
                                 .select("doc_id"), BROADCAST_IDS)
    single = docs.join(copies, "doc_id", "left_anti")
    once = single.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)
