"""Text quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector. A word's context vector is the
sum of those of its neighbours in the training texts, so words used alike
point alike. A document is the mean of its words' vectors; a network with one
hidden layer turns it into a logit, and a temperature fitted on texts kept
apart makes that a calibrated probability.

A "word" here is what a reader sees: its letters, its casing and the marks
around it each have a vector, and so has a word that repeats the one before.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.labelled import labelled_sample, prior_shift
from clickflow.llm.workers import sent_to_workers

SLOTS = 1 << 15
DIMENSIONS = 48
NONZERO = 6
WINDOW = 2
HIDDEN = 32
EPOCHS = 60
USUAL_WORDS = 4
CACHED_WORDS = 100_000
# Texts and new words that are in work at once.
TEXTS_AT_ONCE = 50
WORDS_AT_ONCE = 5000

PARTS = re.compile(rb"^([\x21-\x2f\x3a-\x40\x5b-\x60\x7b-\x7e]*)(.*?)"
                   rb"([\x21-\x2f\x3a-\x40\x5b-\x60\x7b-\x7e]*)$", re.DOTALL)


def _slot(part: bytes) -> int:
    return zlib.crc32(part) % SLOTS


REPEATED = _slot(b"repeated word")


def word_slots(word: bytes) -> tuple[int, int, int]:
    """Vector slots of a word: its letters, its casing with leading marks, its trailing marks."""
    before, core, after = PARTS.match(word).groups()
    case = (b"upper" if core.isupper() and len(core) > 1 else b"title" if core.istitle()
            else b"digit" if core.isdigit() else b"lower" if core else b"none")
    return _slot(core.lower()), _slot(case + b" " + before), _slot(b"end " + after)


class Reader:
    """Mean word vectors of texts, with the vectors of recent words at hand.

    ``usual`` is the mean of an ordinary text; it counts as ``USUAL_WORDS`` more
    words of each text, so a handful of words says little.
    """

    def __init__(self, vectors: np.ndarray, usual: np.ndarray | None = None) -> None:
        self.vectors = vectors
        self.usual = np.zeros(vectors.shape[1], np.float32) if usual is None else usual
        self.places: dict[bytes, int] = {}
        self.known = np.empty((0, vectors.shape[1]), dtype=np.float32)  # filled as far as there are places

    def means(self, texts: Sequence[bytes]) -> np.ndarray:
        words = [t.split() for t in texts]
        found = set().union(*words)
        new = [w for w in found if w not in self.places]
        if len(new) + len(self.places) > CACHED_WORDS:
            self.places.clear()
            new = list(found)
        if new:
            first = len(self.places)
            self.places.update(zip(new, range(first, first + len(new))))
            if len(self.places) > len(self.known):
                grown = np.empty((max(len(self.places), CACHED_WORDS), self.vectors.shape[1]), np.float32)
                grown[:first] = self.known[:first]
                self.known = grown
            for at in range(0, len(new), WORDS_AT_ONCE):
                slots = np.array([word_slots(w) for w in new[at:at + WORDS_AT_ONCE]])
                self.known[first + at:first + at + len(slots)] = self.vectors[slots].sum(axis=1)
        out = np.tile(self.usual, (len(texts), 1))
        for i, found in enumerate(words):
            if found:
                at = np.fromiter(map(self.places.__getitem__, found), np.int64, len(found))
                counts = np.bincount(at) if len(at) > 5000 else None
                total = (self.known[at].sum(axis=0) if counts is None
                         else counts @ self.known[:len(counts)])
                repeats = np.count_nonzero(at[1:] == at[:-1])
                total = total + repeats * 3 * self.vectors[REPEATED] + USUAL_WORDS * self.usual
                out[i] = total / (len(found) + USUAL_WORDS)
        return out


def index_vectors() -> np.ndarray:
    """The fixed sparse vectors of all slots: a few entries of +1 or -1, scaled to length 1."""
    rng = np.random.default_rng(2)
    vectors = np.zeros((SLOTS, DIMENSIONS), dtype=np.float32)
    places = rng.permuted(np.tile(np.arange(DIMENSIONS), (SLOTS, 1)), axis=1)[:, :NONZERO]
    np.put_along_axis(vectors, places, rng.choice([-1.0, 1.0], (SLOTS, NONZERO)), axis=1)
    return vectors / np.sqrt(NONZERO)


def word_vectors(texts: Sequence[bytes]) -> np.ndarray:
    """Index vectors, plus for slots met in ``texts`` the direction of their contexts."""
    index = index_vectors()
    context = np.zeros_like(index)
    seen = np.zeros(SLOTS, dtype=bool)
    for text in texts:
        words = text.split()
        if not words:
            continue
        slots = np.array([word_slots(w) for w in words])
        own = index[slots].sum(axis=1)
        near = np.zeros_like(own)
        for step in range(1, WINDOW + 1):
            near[step:] += own[:-step]
            near[:-step] += own[step:]
        for column in slots.T:
            np.add.at(context, column, near)
        seen[slots] = True
    if seen.any():
        context[seen] -= context[seen].mean(axis=0)
        length = np.linalg.norm(context, axis=1, keepdims=True)
        index += np.divide(context, length, out=np.zeros_like(context), where=length > 0)
    return index.astype(np.float32)


class Network:
    """Input scaling, one hidden layer, one logit and its temperature."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray) -> None:
        rng = np.random.default_rng(3)
        apart = rng.random(len(labels)) < 0.2
        if len(np.unique(labels[apart])) < 2 or len(np.unique(labels[~apart])) < 2:
            apart = np.zeros(len(labels), dtype=bool)
        self.mean, self.scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3
        self.weights = [rng.normal(0, 1 / np.sqrt(inputs.shape[1]), (inputs.shape[1], HIDDEN)),
                        np.zeros(HIDDEN), rng.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        self._fit(inputs[~apart], labels[~apart], rng)
        held = apart if apart.any() else ~apart
        logits, truth = self.logits(inputs[held]), labels[held]
        self.temperature = min(np.geomspace(0.25, 8, 41), key=lambda t: np.mean(
            np.logaddexp(0, np.where(truth == 1, -logits, logits) / t)))

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((inputs - self.mean) / self.scale @ a + b) @ c + d[0]

    def _fit(self, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator) -> None:
        """Adam steps on the cross-entropy with a small weight penalty."""
        scaled = (inputs - self.mean) / self.scale
        first = [np.zeros_like(w) for w in self.weights]
        second = [np.zeros_like(w) for w in self.weights]
        step = 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(labels))
            for at in range(0, len(order), 64):
                rows = order[at:at + 64]
                a, b, c, d = self.weights
                x = scaled[rows]
                hidden = np.tanh(x @ a + b)
                error = (1 / (1 + np.exp(-np.clip(hidden @ c + d[0], -30, 30)))
                         - labels[rows]) / len(rows)
                back = np.outer(error, c) * (1 - hidden ** 2)
                slopes = [x.T @ back + 1e-4 * a, back.sum(axis=0), hidden.T @ error + 1e-4 * c,
                          np.array([error.sum()])]
                step += 1
                for i, g in enumerate(slopes):
                    first[i] = 0.9 * first[i] + 0.1 * g
                    second[i] = 0.999 * second[i] + 0.001 * g * g
                    self.weights[i] = self.weights[i] - 0.003 * (first[i] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)


class QualityModel:
    """Word vectors and network, fitted to texts labelled 1 (good) or 0.

    ``share`` is the share of good texts where the model will be used.
    """

    def __init__(self, texts: Sequence[str], labels: Sequence[int], share: float) -> None:
        raw = [t.encode("utf-8") for t in texts]
        self.vectors = word_vectors(raw)
        values = np.array(labels)
        means = self._means(Reader(self.vectors), raw)
        self.usual = means[values == 1].mean(axis=0) if values.any() else means.mean(axis=0)
        self.network = Network(self._means(self.reader(), raw), values)
        self.shift = prior_shift(labels, share)

    @staticmethod
    def _means(reader: Reader, texts: Sequence[bytes]) -> np.ndarray:
        """Means of all texts, a few at a time, so that few words are in memory at once."""
        return np.concatenate([reader.means(texts[at:at + TEXTS_AT_ONCE])
                               for at in range(0, len(texts), TEXTS_AT_ONCE)])

    def reader(self) -> Reader:
        return Reader(self.vectors, self.usual)

    def scores(self, reader: Reader, texts: Sequence[bytes]) -> np.ndarray:
        logits = self.network.logits(reader.means(texts)) / self.network.temperature + self.shift
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                  per_class: int = 1500) -> QualityModel | None:
    """Fit the model to at most ``per_class`` labelled documents of each class.

    None if no labelled text is found.
    """
    texts, values, share = labelled_sample(docs, labels, label, per_class)
    return QualityModel(texts, values, share) if texts else None


def with_quality(docs: DataFrame, model: QualityModel | None, name: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is good in column ``name``.

    A null text counts as empty; empty texts get the score of a text without
    words. Without a model (nothing was labelled) every score is 0.5. An
    existing column ``name`` is replaced.
    """
    docs = docs.drop(name)
    if model is None:
        return docs.withColumn(name, F.lit(0.5))
    kept = sent_to_workers(docs.sparkSession, model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = kept().reader()
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            scores = [kept().scores(reader,
                                        [t or b"" for t in texts.slice(at, TEXTS_AT_ONCE).to_pylist()])
                      for at in range(0, batch.num_rows, TEXTS_AT_ONCE)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(scores or [np.empty(0)]), pa.float64())],
                names=[*batch.schema.names, name])

    schema = ", ".join(f"`{c}` {kind}" for c, kind in [*docs.dtypes, (name, "double")])
    return docs.withColumn("text", F.col("text").cast("string")).mapInArrow(scored, schema)
