"""Packing documents into fixed-length training sequences.

Documents stay in the order in which they are read. The token stream is cut
into windows of at most ``length`` tokens; a dynamic program chooses the cuts
so that padding plus penalties for cutting documents apart is least. Its
window minimum comes from a monotone queue, so each candidate cut costs
constant time. No row is shuffled: each input partition is packed where it is
read, which leaves one partly filled sequence per partition.
"""

from __future__ import annotations

import os
from array import array
from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.words import fold
from clickflow.llm.workers import once_per_process

SEQUENCE_TOKENS = 2048
END_ID = 1
# Costs of a cut, counted in tokens of padding.
SENTENCE_CUT = 2
INNER_CUT = 8
# A document may also be cut inside a sentence, after every so many tokens.
INNER_STEP = 64
# Windows decided together; the last one of them is decided again with what follows.
HORIZON = 256
CACHED_WORDS = 1_600_000
# Marks that the tokenizer parts from a letter or digit before them.
MARKS = b"!\"#$%&()*+,-./:;=?@[\\]^_`{|}~"

SCHEMA = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class Encoder:
    """Token ids of texts as packed little-endian 32-bit integers.

    The tokenizer ignores ASCII case and never joins characters across a
    space, so it need only see each distinct word once. It also parts a letter
    or digit from the marks behind it, so "word," takes the ids of "word" and ",".
    """

    def __init__(self, vocabulary: str, cached_words: int = CACHED_WORDS) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.cached_words = cached_words
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}
        self.sentence_ends = np.frombuffer(b"".join(self._ids([b".", b"!", b"?"])), dtype="<u4")

    def _ids(self, words: Sequence[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([w.decode("utf-8") for w in words],
                                                 add_special_tokens=False)
        return [array("I", f.ids).tobytes() for f in found]

    def _learn(self, words: set[bytes]) -> None:
        """Make the ids of ``words`` known."""
        # Subtracting sets of keys would walk all of them, and most words are known.
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.cached_words // 2:
            self.known, self.earlier = {}, self.known
            new = list(words)
        whole, marked = set(), {}
        for word in new:
            if word in self.earlier:
                self.known[word] = self.earlier[word]
                continue
            core = word.rstrip(MARKS)
            if core != word and (core[-1:].isalnum() or core.decode("utf-8").lower()[-1:].isalpha()):
                marked[word] = core, word[len(core):]
                whole.update(marked[word])
            else:
                whole.add(word)
        plain = [w for w in whole if w not in self.known]
        self.known.update(zip(plain, self._ids(plain)))
        for word, (core, marks) in marked.items():
            self.known[word] = self.known[core] + self.known[marks]

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        folded = [fold(t) for t in texts]
        words = [f.split() for f in folded]
        self._learn(set().union(*words))
        of = self.known.__getitem__
        # Names of special tokens are matched as written, case included.
        return [self._ids([t.encode("utf-8")])[0] if b"<|" in f else b"".join(map(of, w))
                for t, f, w in zip(texts, folded, words)]


def choose_cuts(places: Sequence[int], penalties: Sequence[int], length: int,
                final: bool) -> list[int]:
    """Indexes into ``places`` at which windows end, of least total cost.

    ``places`` are the candidate cuts in tokens, rising by at most ``length``;
    the stream begins at 0. A window costs its padding and the penalty of its
    end. If more of the stream follows (not ``final``), the windows need not
    reach the last place: what lies behind the last cut is left open.
    """
    starts = [0, *places]
    reached, came = [0], [0]  # least cost up to each start plus its place
    queue = deque([0])  # starts within reach, that sum rising
    for j, (place, penalty) in enumerate(zip(places, penalties), 1):
        while place - starts[queue[0]] > length:
            queue.popleft()
        value = reached[queue[0]] + length + penalty
        reached.append(value)
        came.append(queue[0])
        while queue and reached[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    at = len(starts) - 1
    if not final:
        at = min((i for i in range(len(starts)) if starts[-1] - starts[i] <= length),
                 key=lambda i: reached[i] - starts[i])
    cuts = []
    while at:
        cuts.append(at - 1)
        at = came[at]
    return cuts[::-1]


class Packer:
    """Packs a stream of tokenized documents; ``rows`` are finished pieces."""

    def __init__(self, length: int, end_id: int, first_sequence: int) -> None:
        self.length, self.sequence = length, first_sequence
        self.end = np.array([end_id], dtype="<u4").tobytes()
        self.rows: list[tuple] = []
        self.stream: list[bytes] = []
        self.size = 0  # tokens in the stream
        self.documents: list[tuple[int, int | None, int, int]] = []  # stream place, id, start, all
        self.places: list[int] = []
        self.penalties: list[int] = []

    def add(self, doc_id: int | None, ids: bytes, sentence_ends: np.ndarray) -> None:
        tokens = np.frombuffer(ids, dtype="<u4")
        cost = np.zeros(len(tokens) + 1, dtype=np.int64)
        cost[INNER_STEP - 1::INNER_STEP] = INNER_CUT
        for mark in sentence_ends:
            cost[:-1][tokens == mark] = SENTENCE_CUT
        at = np.flatnonzero(cost[:-1])
        self.places += (self.size + 1 + at).tolist()
        self.penalties += cost[at].tolist()
        self.documents.append((self.size, doc_id, 0, len(tokens) + 1))
        self.stream += (ids, self.end)
        self.size += len(tokens) + 1
        self.places.append(self.size)
        self.penalties.append(0)
        if self.size >= HORIZON * self.length:
            self.flush(final=False)

    def flush(self, final: bool) -> None:
        """Turn the stream into pieces up to the last chosen cut and keep the rest."""
        if not self.size:
            return
        data = b"".join(self.stream)
        cuts = choose_cuts(self.places, self.penalties, self.length, final)
        at, k = 0, 0
        for cut in cuts:
            end, window = self.places[cut], at
            while at < end:
                begin, doc_id, start, total = self.documents[k]
                stop = min(end, begin + total - start)
                self.rows.append((doc_id, start + at - begin, stop - at, data[4 * at:4 * stop],
                                  total, self.sequence, at - window))
                at = stop
                k += at == begin + total - start
            self.sequence += 1
        used = cuts[-1] + 1 if cuts else 0
        self.stream, self.size = [data[4 * at:]], self.size - at
        self.documents = [(max(begin - at, 0), doc_id, start + max(at - begin, 0), total)
                          for begin, doc_id, start, total in self.documents[k:]]
        self.places = [p - at for p in self.places[used:]]
        self.penalties = self.penalties[used:]


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID, cached_words: int = CACHED_WORDS) -> DataFrame:
    """Pieces of ``docs``, placed in sequences of at most ``length`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer_file`` is read where this function is called, so executors
    need no copy. A document is the tokens of its whole text, then ``end_id``;
    a null or empty text is ``end_id`` alone, and repeated rows are packed as
    often as they occur. A null ``doc_id`` stays null. Returns per piece:
    ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``token_ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens`` (of the whole document), ``sequence_id`` and ``offset`` in
    that sequence. An empty table gives an empty result.

    ``cached_words`` is how many words a task remembers, at about 200 bytes
    each; fewer save memory and cost time, and the result is the same.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_process(f"encoder {tokenizer_file} {cached_words}",
                                   lambda: Encoder(vocabulary.value, cached_words))
        packer = Packer(length, end_id, TaskContext.get().partitionId() << 33)

        def pieces() -> pa.RecordBatch:
            rows, packer.rows = packer.rows, []
            return pa.RecordBatch.from_arrays(
                [pa.array(column, pa.binary() if i == 3 else pa.int64())
                 for i, column in enumerate(zip(*rows))],
                names=[field.split()[0] for field in SCHEMA.split(", ")])

        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(texts)):
                packer.add(doc_id, ids, encoder.sentence_ends)
            if packer.rows:
                yield pieces()
        packer.flush(final=True)
        if packer.rows:
            yield pieces()

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(packed, SCHEMA))
