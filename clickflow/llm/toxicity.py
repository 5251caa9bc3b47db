"""Toxicity from subword embeddings averaged into a linear softmax.

A word is the bag of its character n-grams, so a misspelt insult shares most
of its vectors with the word it disguises. The vectors of a few words in a row
are averaged and a softmax over two classes, trained jointly with the vectors,
scores that passage. A document is as toxic as its worst passage: one insult
in a long text still counts.

Labels are given per document. Training starts from passages drawn anywhere
and then keeps to the passages that score highest in each document, which in
toxic ones are those that made them toxic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.labelled import labelled_sample, prior_shift
from clickflow.llm.words import fold, span_hashes
from clickflow.llm.workers import sent_to_workers

SLOTS = 1 << 16
DIMENSIONS = 8
GRAMS = (3, 4, 5, 6)
PASSAGE = 2
DRAWN = 40
# Words whose n-grams are computed together, which bounds the memory of training.
TOGETHER = 10_000
ROUNDS = 8
CACHED_WORDS = 200_000
EDGES = b".,;:!?*$%&#()[]\"'|-"


def word_grams(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all character n-grams of the words, and where each word's begin.

    Words are taken between ``<`` and ``>`` without the marks around them; each
    also has a slot of its own.
    """
    marked = [b"<" + w.strip(EDGES) + b">" for w in words]
    lengths = np.array([len(w) for w in marked])
    first = np.cumsum(lengths) - lengths
    blob = b"".join(marked)
    starts, ends, owners = [first], [first + lengths], [np.arange(len(words))]
    place = np.arange(len(blob))
    owner = np.repeat(np.arange(len(words)), lengths)
    room = (first + lengths)[owner] - place
    for n in GRAMS:
        fits = room >= n
        starts.append(place[fits])
        ends.append(place[fits] + n)
        owners.append(owner[fits])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    slots = span_hashes(blob, np.concatenate(starts)[order], np.concatenate(ends)[order]) >> np.uint64(48)
    return slots.astype(np.uint16), np.searchsorted(owner[order], np.arange(len(words) + 1))


def passage_means(values: np.ndarray) -> np.ndarray:
    """Mean of each run of ``PASSAGE`` values; of all of them if there are fewer."""
    width = min(PASSAGE, len(values))
    total = np.concatenate([[0.0], np.cumsum(values)])
    return (total[width:] - total[:-width]) / width


class ToxicityModel:
    """Embeddings and softmax weights fitted to texts labelled 1 (toxic) or 0."""

    def __init__(self, texts: Sequence[str], labels: Sequence[int], share: float) -> None:
        rng = np.random.default_rng(5)
        found: set[bytes] = set()
        for text in texts:
            found.update(fold(text).split())
        vocabulary = {w: i for i, w in enumerate(sorted(found))}
        docs = [np.array([vocabulary[w] for w in fold(t).split()], dtype=np.int32) for t in texts]
        self.vectors = rng.normal(0, 0.1, (SLOTS, DIMENSIONS))
        self.softmax = rng.normal(0, 0.1, (DIMENSIONS, 2))
        self.bias = np.zeros(2)
        self.steepness, self.shift = 1.0, 0.0
        values = np.array(labels)
        filled = [i for i, d in enumerate(docs) if len(d)]
        if not filled or len(np.unique(values[filled])) < 2:
            self.shift = 30.0 if values.all() else -30.0
            self.scores_by_slot = np.zeros(SLOTS)
            return
        words = list(vocabulary)
        parts = [word_grams(words[at:at + TOGETHER]) for at in range(0, len(words), TOGETHER)]
        self.grams = np.concatenate([grams for grams, _ in parts])
        self.begins = np.cumsum(np.concatenate([[0], *(np.diff(begins) for _, begins in parts)]))
        self.squares = [np.full_like(w, 1e-6) for w in (self.vectors, self.softmax, self.bias)]
        apart = set(rng.permutation(filled)[:len(filled) // 5].tolist())
        taught = [i for i in filled if i not in apart]
        for round_no in range(ROUNDS):
            if round_no < 2:
                chosen = [(i, at) for i in taught
                          for at in rng.integers(0, max(1, len(docs[i]) - PASSAGE + 1), DRAWN)]
            else:
                by_word = self._word_scores()
                chosen = [(i, int(passage_means(by_word[docs[i]]).argmax())) for i in taught] * 4
            self._fit([docs[i][at:at + PASSAGE] for i, at in chosen],
                      values[[i for i, _ in chosen]], rng)
        by_word = self._word_scores()
        self._calibrate(np.array([passage_means(by_word[docs[i]]).max() for i in filled]),
                        values[filled])
        self.shift += prior_shift(labels, share)
        self.scores_by_slot = self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0])
        del self.grams, self.begins, self.squares, self.vectors

    def _word_scores(self) -> np.ndarray:
        by_slot = self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0])
        sums = []
        for at in range(0, len(self.begins) - 1, TOGETHER):
            begins = self.begins[at:at + TOGETHER + 1]
            grams = self.grams[begins[0]:begins[-1]]
            sums.append(np.add.reduceat(by_slot[grams], begins[:-1] - begins[0]))
        return np.concatenate(sums) / np.diff(self.begins)

    def _fit(self, passages: list[np.ndarray], labels: np.ndarray,
             rng: np.random.Generator) -> None:
        """One pass of adaptive gradient steps over the passages."""
        order = rng.permutation(len(passages))
        for at in range(0, len(order), 512):
            rows = order[at:at + 512]
            words = np.concatenate([passages[i] for i in rows])
            sizes = np.array([len(passages[i]) for i in rows])
            counts = self.begins[words + 1] - self.begins[words]
            ends = np.cumsum(counts)
            grams = self.grams[np.arange(ends[-1]) + np.repeat(self.begins[words] - ends + counts,
                                                               counts)]
            passage = np.repeat(np.arange(len(rows)), sizes)
            share = np.repeat(1 / counts / sizes[passage], counts)
            owner = np.repeat(passage, counts)
            begins = np.concatenate([[0], np.cumsum(np.bincount(owner))[:-1]])
            mean = np.add.reduceat(self.vectors[grams] * share[:, None], begins)
            logits = mean @ self.softmax + self.bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            back = (error @ self.softmax.T)[owner] * share[:, None]
            slope = np.stack([np.bincount(grams, back[:, k], SLOTS) for k in range(DIMENSIONS)], 1)
            for weights, square, g in zip((self.vectors, self.softmax, self.bias), self.squares,
                                          (slope, mean.T @ error, error.sum(axis=0))):
                square += g * g
                weights -= 0.3 * g / np.sqrt(square)

    def _calibrate(self, worst: np.ndarray, labels: np.ndarray) -> None:
        """Logistic fit from the worst passage's score to the document's label."""
        x = np.stack([worst, np.ones(len(worst))], axis=1)
        weights = np.zeros(2)
        for _ in range(30):  # Newton steps
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
            weights -= np.linalg.solve(curve, x.T @ (p - labels) + 1e-2 * weights)
        self.steepness, self.shift = weights.tolist()


class Reader:
    """Scores of texts, with those of recent words at hand."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model = model
        self.known: dict[bytes, float] = {}

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        split = [fold(t).split() for t in texts]
        words = set().union(*split)
        if len(self.known) + len(words) > CACHED_WORDS:
            self.known = {}
        if new := [w for w in words if w not in self.known]:
            grams, begins = word_grams(new)
            sums = np.add.reduceat(self.model.scores_by_slot[grams], begins[:-1])
            self.known.update(zip(new, (sums / np.diff(begins)).tolist()))
        of = self.known.__getitem__
        worst = np.array([passage_means(np.fromiter(map(of, words), float, len(words))).max()
                          if words else 0.0 for words in split])
        logits = self.model.steepness * worst + self.model.shift
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                   per_class: int = 1500) -> ToxicityModel | None:
    """Fit the model to at most ``per_class`` labelled documents of each class.

    None if no labelled text is found.
    """
    texts, values, share = labelled_sample(docs, labels, label, per_class)
    return ToxicityModel(texts, values, share) if texts else None


def with_toxicity(docs: DataFrame, model: ToxicityModel | None, name: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic in column ``name``.

    A null text counts as empty; an empty text has the score of a text whose
    words say nothing either way. Without a model (nothing was labelled) every
    score is 0. An existing column ``name`` is replaced.
    """
    docs = docs.drop(name)
    if model is None:
        return docs.withColumn(name, F.lit(0.0))
    kept = sent_to_workers(docs.sparkSession, model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(kept())
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            scores = [reader.scores([t or b"" for t in texts.slice(at, 500).to_pylist()])
                      for at in range(0, batch.num_rows, 500)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(scores or [np.empty(0)]), pa.float64())],
                names=[*batch.schema.names, name])

    schema = ", ".join(f"`{c}` {kind}" for c, kind in [*docs.dtypes, (name, "double")])
    return docs.withColumn("text", F.col("text").cast("string")).mapInArrow(scored, schema)
