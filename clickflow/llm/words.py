"""Words and word sequences of many texts as 64-bit hashes, computed with numpy.

A word is a run of characters other than space and the controls 9 to 13, after
A-Z became a-z. Hashes depend on the bytes of the word alone, so they agree
between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from clickflow.llm.workers import once_per_process

# Lower-cases ASCII letters and turns each separator into a space.
FOLD = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
# The same with ASCII punctuation also taken as a separator.
PLAIN = bytes(32 if c == 32 or 33 <= c <= 126 and not chr(c).isalnum() else c for c in FOLD)

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_PIECE_BYTES = 1 << 18


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``size`` of each."""
    def powers(base: int, size: int) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    tables = once_per_process("power tables", lambda: {})
    if len(tables.get("up", ())) < size:
        size = 1 << (size - 1).bit_length()  # longer texts may follow
        tables["up"], tables["down"] = powers(_BASE, size), powers(_BASE_INVERSE, size)
    return tables["up"], tables["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def fold(text: str | bytes | None, table: bytes = FOLD) -> bytes:
    """UTF-8 bytes of a text with a-z for A-Z and one kind of separator."""
    raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text or b""
    return raw.translate(table)


def span_hashes(piece: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte runs from ``starts`` to ``ends``; equal bytes hash equally."""
    data = np.frombuffer(piece, dtype=np.uint8)
    up, down = _power_tables(max(len(data), _PIECE_BYTES))
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(data * up[:len(data)], out=running[1:])
    return mix((running[ends] - running[starts]) * down[starts])


def _piece_hashes(piece: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words of a folded piece of text."""
    inside = np.zeros(len(piece) + 2, dtype=np.int8)
    inside[1:-1] = np.frombuffer(piece, dtype=np.uint8) != 32
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return span_hashes(piece, starts, ends), starts


def word_hashes(texts: Sequence[str | bytes | None], table: bytes = FOLD,
                ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index at which each text begins.

    The second array has one entry more than there are texts. Text is hashed
    in pieces of a quarter megabyte, cut between words, so a very long text
    needs little more memory than its own hashes.
    """
    folded = [fold(t, table) for t in texts]
    begins = np.cumsum([0] + [len(t) + 1 for t in folded])
    blob = b" ".join(folded) + b" "
    hashes, places, at = [], [], 0
    while at < len(blob):
        end = at + _PIECE_BYTES
        if end < len(blob):
            cut = blob.rfind(b" ", at, end)
            end = (cut if cut > at else blob.find(b" ", end)) + 1
        h, starts = _piece_hashes(blob[at:end])
        hashes.append(h)
        places.append(starts + at)
        at = max(end, at + 1)
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(folded) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), begins)


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of each run of ``n`` consecutive words; of the whole text if it has fewer.

    A text without words has none.
    """
    if not len(words):
        return words
    width = min(n, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total = mix(total * np.uint64(_BASE) + words[i:len(words) - width + 1 + i])
    return total
