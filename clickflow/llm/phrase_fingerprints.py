"""Fingerprints of texts from their Lempel-Ziv phrases.

A text is parsed left to right into phrases: each is the longest one seen
before plus one more byte, as a dictionary compressor does. Two texts that
would compress each other well share many phrases. The set of phrases is
hashed and summed up by minimum hashes, one character per coordinate, so a
fingerprint has a fixed length and two of them can be compared by SQL.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.words import span_hashes
from clickflow.llm.workers import once_per_process

COORDINATES = 256
# One character holds six bits of a minimum, so unequal minima agree once in 64.
ALPHABET = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz-"

# A dictionary starts anew after so many bytes, which bounds its memory.
DICTIONARY_BYTES = 1 << 20

_BINS = np.arange(COORDINATES, dtype=np.uint32)
_WIDTH = (1 << 32) // COORDINATES


def _lenders() -> np.ndarray:
    """For each bin, all bins in an order of its own: where an empty one borrows from."""
    return once_per_process("lending bins", lambda: np.random.default_rng(8).permuted(
        np.tile(_BINS, (COORDINATES, 1)), axis=1))


def phrase_ends(data: bytes) -> list[int]:
    """Where each phrase of the parse ends; the last one may repeat an earlier phrase."""
    ends: list[int] = []
    at = 0
    for block in range(0, len(data), DICTIONARY_BYTES):
        node = root = {}
        for byte in data[block:block + DICTIONARY_BYTES]:
            at += 1
            if byte in node:
                node = node[byte]
            else:
                node[byte] = {}
                node = root
                ends.append(at)
        if node is not root:
            ends.append(at)
    return ends


@lru_cache(maxsize=256)
def fingerprint(data: bytes) -> str:
    """Fingerprint of a text's UTF-8 bytes; of an empty text, an empty string.

    Phrase hashes fall into one bin per coordinate, and each bin keeps its
    least; a bin without phrases takes the value of the first filled one in an
    order fixed for that bin.
    """
    if not data:
        return ""
    ends = np.array(phrase_ends(data))
    hashes = np.sort(span_hashes(data, np.concatenate([[0], ends[:-1]]), ends).astype(np.uint32))
    least = hashes[np.minimum(np.searchsorted(hashes, _BINS * np.uint32(_WIDTH)), len(hashes) - 1)]
    filled = least // np.uint32(_WIDTH) == _BINS
    empty = np.flatnonzero(~filled)
    if len(empty):
        lenders = _lenders()[empty]
        least[empty] = least[lenders[np.arange(len(empty)), filled[lenders].argmax(axis=1)]]
    symbols = np.frombuffer(ALPHABET, dtype=np.uint8)
    return symbols[(least * np.uint32(0x9E3779B1)) >> np.uint32(26)].tobytes().decode("ascii")


def with_fingerprints(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints.

    ``names`` gives the name of the new column for each text column; all other
    columns stay. A null text has the fingerprint of an empty one, "". Equal
    texts have equal fingerprints. Fingerprints of recent texts are
    remembered, so a text that recurs in the next rows is parsed once.
    """
    texts = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary").alias(c)
                        if c in names else F.col(c) for c in df.columns])
    schema = ", ".join(f"`{names.get(c, c)}` {'string' if c in names else kind}"
                       for c, kind in texts.dtypes)

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [pa.array([fingerprint(v.as_py()) for v in column], pa.string())
                       if name in names else column
                       for name, column in zip(batch.schema.names, batch.columns)]
            yield pa.RecordBatch.from_arrays(
                columns, names=[names.get(c, c) for c in batch.schema.names])

    return texts.mapInArrow(replaced, schema)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of common phrases of two fingerprinted texts, 0 to 1.

    1 for equal fingerprints, empty ones included; 0 if only one is empty.
    """
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    same = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y),
                           lambda equal: equal))
    by_chance = 1.0 / len(ALPHABET)
    return (F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0)
            .otherwise(F.greatest(F.lit(0.0), (same / COORDINATES - by_chance) / (1 - by_chance))))
