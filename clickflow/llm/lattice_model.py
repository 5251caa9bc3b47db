"""Text probability from subword lattices.

A word can be cut into pieces of an existing subword vocabulary in many ways.
Its spelling probability is the sum over all of them, by forward recursion in
log space over the lattice of pieces, each weighted by its unigram score. The
scores start from the vocabulary's own ranking and are fitted to the distinct
words of the corpus by expectation maximisation.

A word met in training is also one piece of the lattice by itself, at its
count less a discount; the discounted mass goes to spelling, so new words have
a proper probability and rare ones borrow some. A text is its words and one
end, and its probability the product over them, which is the marginal over all
segmentations because no piece crosses a word boundary.

Texts come in kinds, such as languages, that favour different words. Kinds are
found by clustering all training texts by their frequent words; every training
text is then counted under its kind. Each kind has its own word probabilities, which
fall back on the general ones, and a text's probability is summed over kinds.

Texts also quote themselves. Where two words in a row occurred before in a
text, the word that followed them then gets a share of the probability, as
large as such recalls have proved right in that text so far.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.words import fold, mix, span_hashes
from clickflow.llm.workers import sent_to_workers
from clickflow.session import stage

LONGEST_PIECE = 16
FITTING_ROUNDS = 2
# The most frequent words are looked up where a text is read; only rarer ones are shuffled.
FREQUENT_WORDS = 100_000
# Words are counted in about so many bytes of text before they leave a task.
TEXT_BYTES = 8 << 20
KINDS = 6
# The most frequent training words, by which kinds are told apart.
KIND_WORDS = 2000
# Where those are counted, a word counts from this share of the words seen together.
KIND_WORD_SHARE = 1e-5
KIND_ROUNDS = 30

_SIEVE_BITS = np.uint64(20)
_WORDS_AT_ONCE = 4000
_LONG_WORD = 64


def vocabulary_pieces(model_file: str) -> list[bytes]:
    """Distinct pieces of a SentencePiece vocabulary by rank, folded, and then all bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = {}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            piece = fold(model.id_to_piece(i).replace("▁", ""))
            if 0 < len(piece) <= LONGEST_PIECE and b" " not in piece:
                pieces[piece] = None
    pieces.update((bytes([b]), None) for b in range(256) if b != 32)
    return list(pieces)


class Lattice:
    """Pieces with log probabilities; the last entry of ``weights`` is the end of a word."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        blob = b"".join(pieces)
        ends = np.cumsum([len(p) for p in pieces])
        hashes = span_hashes(blob, np.concatenate([[0], ends[:-1]]), ends)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.sieve = np.zeros(1 << int(_SIEVE_BITS), dtype=bool)
        self.sieve[hashes >> (np.uint64(64) - _SIEVE_BITS)] = True
        self.fit(1.0 / (np.arange(len(pieces) + 1) + 10.0))

    def fit(self, counts: np.ndarray) -> None:
        """Set the probabilities in proportion to expected counts."""
        smoothed = counts + 1e-3
        self.weights = np.log(smoothed / smoothed.sum())

    def _arcs(self, words: Sequence[bytes]) -> tuple[np.ndarray, ...]:
        """Word, start, end and piece of all arcs, ordered by end and then word."""
        lengths = np.array([len(w) for w in words])
        blob = b"".join(words)
        word = np.repeat(np.arange(len(words)), lengths)
        place = np.arange(len(blob))
        start = place - np.repeat(np.cumsum(lengths) - lengths, lengths)
        room = lengths[word] - start
        found = []
        for n in range(1, min(LONGEST_PIECE, int(lengths.max())) + 1):
            at = place[room >= n]
            hashes = span_hashes(blob, at, at + n)
            likely = self.sieve[hashes >> (np.uint64(64) - _SIEVE_BITS)]
            at, hashes = at[likely], hashes[likely]
            k = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            hit = self.hashes[k] == hashes
            found.append((word[at[hit]], start[at[hit]], start[at[hit]] + n, self.order[k[hit]]))
        w, a, b, piece = (np.concatenate(column) for column in zip(*found))
        order = np.argsort(b * len(words) + w, kind="stable")
        return w[order], a[order], b[order], piece[order]

    @staticmethod
    def _summed(shape: tuple[int, int], word: np.ndarray, source: np.ndarray, target: np.ndarray,
                weight: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Log-space recursion along arcs ordered by ``target`` and ``word``."""
        total = np.full(shape, -np.inf)
        total[np.arange(shape[0]), begin] = 0.0
        steps = np.flatnonzero(np.diff(target, prepend=-1))
        for a, b in zip(steps, [*steps[1:], len(target)]):
            w = word[a:b]
            values = total[w, source[a:b]] + weight[a:b]
            first = np.flatnonzero(np.diff(w, prepend=-1))
            most = np.maximum.reduceat(values, first)
            safe = np.where(np.isfinite(most), most, 0.0)
            sums = np.add.reduceat(np.exp(values - np.repeat(safe, np.diff(first, append=b - a))), first)
            with np.errstate(divide="ignore"):
                total[w[first], target[a]] = safe + np.log(sums)
        return total

    def _batches(self, words: Sequence[bytes]) -> Iterator[np.ndarray]:
        sizes = np.array([len(w) for w in words])
        order = np.argsort(sizes, kind="stable")
        short = int((sizes <= _LONG_WORD).sum())
        for at in range(0, short, _WORDS_AT_ONCE):
            yield order[at:min(at + _WORDS_AT_ONCE, short)]
        for at in range(short, len(words)):
            yield order[at:at + 1]

    def spelling(self, words: Sequence[bytes]) -> np.ndarray:
        """Natural log probability of each non-empty word, over all its segmentations."""
        out = np.empty(len(words))
        end = self.weights[-1]
        for rows in self._batches(words):
            batch = [words[i] for i in rows]
            word, a, b, piece = self._arcs(batch)
            sizes = np.array([len(w) for w in batch])
            forward = self._summed((len(batch), sizes.max() + 1), word, a, b, self.weights[piece],
                                   np.zeros(len(batch), dtype=np.int64))
            out[rows] = forward[np.arange(len(batch)), sizes] + end - np.log1p(-np.exp(end))
        return out

    def expected(self, words: Sequence[bytes]) -> np.ndarray:
        """Expected number of uses of each piece, and of ends, in spelling the words once."""
        counts = np.zeros(len(self.weights))
        counts[-1] = len(words)
        for rows in self._batches(words):
            batch = [words[i] for i in rows]
            word, a, b, piece = self._arcs(batch)
            sizes = np.array([len(w) for w in batch])
            shape, weight = (len(batch), sizes.max() + 1), self.weights[piece]
            forward = self._summed(shape, word, a, b, weight, np.zeros(len(batch), dtype=np.int64))
            order = np.argsort(word - a * len(batch), kind="stable")
            # The same recursion from the end: places are counted backwards.
            far = sizes.max()
            backward = self._summed(shape, word[order], far - b[order], far - a[order],
                                    weight[order], far - sizes)
            total = forward[np.arange(len(batch)), sizes]
            share = np.exp(forward[word, a] + weight + backward[word, far - b] - total[word])
            counts[:-1] += np.bincount(piece, share, len(counts) - 1)
        return counts


class Words(NamedTuple):
    """All words of some texts in order: the number of each among the distinct ones, and its text."""

    distinct: pa.Array
    number: np.ndarray
    text: np.ndarray


def read_words(texts: pa.Array) -> Words:
    """Words of string ``texts``, with a-z for A-Z; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = lists.flatten().dictionary_encode()
    number = words.indices.to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
    # White space at either end of a text splits off an empty string.
    if (empty := words.dictionary.index("").as_py()) >= 0:
        filled = number != empty
        number, text = number[filled], text[filled]
    return Words(words.dictionary.cast(pa.binary()), number, text)


def places_in(known: pa.Array, words: pa.Array) -> np.ndarray:
    """Place of each of ``words`` among the ``known`` ones, or -1."""
    return pc.index_in(words, value_set=known).fill_null(-1).to_numpy().astype(np.int64)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``TEXT_BYTES``, but for the last one."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= TEXT_BYTES:
            yield pa.concat_batches(held)
            held.clear()
    if held:
        yield pa.concat_batches(held)


def recalled(number: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words of each text follow the pair before them as they did last time.

    The arrays are those of ``Words``. Returns for each word whether it was
    recalled, and the share of probability that the recalled word had (0 where
    the pair before is new). Shares rest on earlier words of the text only.
    """
    right = np.zeros(len(number), dtype=bool)
    share = np.zeros(len(number))
    first = np.flatnonzero(text[2:] == text[:-2])  # a pair stands before word first + 2
    if len(first):
        many = int(number.max()) + 1
        pair = (text[first] * many + number[first]) * many + number[first + 1]
        # Most pairs occur once: those alone in their slot need no sorting.
        slot = (mix(pair.view(np.uint64)) >> np.uint64(43)).view(np.int64)
        often = np.flatnonzero(np.bincount(slot)[slot] > 1)
        often = often[np.argsort(pair[often], kind="stable")]
        pair, place = pair[often], first[often] + 2
        again = np.flatnonzero(pair[1:] == pair[:-1])
        now, last = place[again + 1], place[again]
        by_time = np.argsort(now)
        now, last = now[by_time], last[by_time]
        hit = number[now] == number[last]
        right[now] = hit
        begins = np.searchsorted(text[now], text[now])  # first recall of the same text
        hits = np.cumsum(hit) - hit
        share[now] = (hits - hits[begins] + 0.25) / (np.arange(len(now)) - begins + 1.0)
    return right, share


class Kinds:
    """Clusters of texts by their frequent words, as a mixture of word distributions.

    ``weights`` has a row for each frequent word and a column for each kind:
    the log of how much likelier the word is in that kind than everywhere.
    """

    def __init__(self, words: Sequence[bytes], weights: np.ndarray) -> None:
        self.words = pa.array(words, pa.binary())
        self.weights = weights

    def counts(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, place and times of each frequent word in each text, in this order."""
        at = places_in(self.words, words.distinct)[words.number]
        many = max(1, len(self.words))
        cells, times = np.unique((words.text * many + at)[at >= 0], return_counts=True)
        return cells // many, cells % many, times

    def of_texts(self, words: Words, texts: int) -> np.ndarray:
        """The kind of each of so many texts."""
        text, places, times = self.counts(words)
        return np.array([np.bincount(text, times * column[places], texts) for column in self.weights.T]).argmax(axis=0)

    def kind(self, words: Sequence[bytes]) -> int:
        return int(self.of_texts(read_words(pa.array([b" ".join(words).decode()])), 1)[0])


def _fits(batch: pa.RecordBatch, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Places and times of all texts in a row, the text of each, and each text's fit to the kinds."""
    places, times = (batch[c].flatten().to_numpy() for c in ("places", "times"))
    sizes = batch["places"].value_lengths().to_numpy()
    fit = np.add.reduceat(weights[places] * times[:, None], np.cumsum(sizes) - sizes, axis=0)
    return places, times, np.repeat(np.arange(len(sizes)), sizes), fit


def _least_explained(texts: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and times of the text that the kinds so far fit worst; without any, of the longest."""
    sent = sent_to_workers(texts.sparkSession, weights)

    def worst(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, times, text, fit = _fits(batch, sent())
                size = np.bincount(text, times)
                best = fit.max(axis=1) / (size + 50) if fit.shape[1] else -size
                i = int(best.argmin())
                yield pa.record_batch({"fit": pa.array(best[i:i + 1]), "places": batch["places"].slice(i, 1),
                                       "times": batch["times"].slice(i, 1)})

    row = (texts.mapInArrow(worst, "fit double, places array<int>, times array<int>")
           .orderBy("fit", "places", "times").first())
    return np.array(row["places"]), np.array(row["times"])


def _kind_words(texts: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Expected occurrences of each frequent word in texts of each kind."""
    sent = sent_to_workers(texts.sparkSession, weights)

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(weights.size)
        for batch in batches:
            if batch.num_rows:
                places, times, text, fit = _fits(batch, sent())
                share = np.exp(fit - fit.max(axis=1, keepdims=True))
                # Multiples of a power of two add up to the same sum in any order.
                share = np.round(share / share.sum(axis=1, keepdims=True) * 2 ** 20) / 2 ** 20
                for k in range(KINDS):
                    total[k::KINDS] += np.bincount(places, times * share[text, k], len(weights))
        used = np.flatnonzero(total)
        yield pa.record_batch({"cell": pa.array(used, pa.int32()), "times": pa.array(total[used])})

    total = np.zeros(weights.size)
    for row in (texts.mapInArrow(expected, "cell int, times double").groupBy("cell")
                .agg(F.sum("times").alias("times")).collect()):
        total[row["cell"]] = row["times"]
    return total.reshape(weights.shape)


def _frequent_words(docs: DataFrame) -> list:
    """The most frequent words of all texts and how often they occur.

    A word that is frequent everywhere is frequent somewhere, so rare words need
    not leave the tasks that meet them. Each count misses at most
    ``KIND_WORD_SHARE`` of all words.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _joined(batches):
            words = read_words(batch["text"])
            times = np.bincount(words.number, minlength=len(words.distinct))
            kept = np.flatnonzero(times >= max(1, len(words.number) * KIND_WORD_SHARE))
            yield pa.record_batch({"word": words.distinct.take(pa.array(kept)), "trained": pa.array(times[kept])})

    return (docs.select(F.col("text").cast("string")).mapInArrow(counted, "word binary, trained long")
            .groupBy("word").agg(F.sum("trained").alias("trained"))
            .orderBy(F.desc("trained"), "word").limit(KIND_WORDS).collect())


def text_kinds(docs: DataFrame) -> Kinds:
    """Kinds of all texts of ``docs`` that are not ``apart``."""
    docs = docs.where("not apart and text is not null")
    frequent = _frequent_words(docs)
    kinds = Kinds([bytes(r["word"]) for r in frequent], np.zeros((len(frequent), KINDS)))
    if not frequent:
        return kinds
    sent = sent_to_workers(docs.sparkSession, kinds)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, *columns = sent().counts(read_words(batch["text"]))
            begins = pa.array([*np.flatnonzero(np.diff(text, prepend=-1)), len(text)], pa.int32())
            yield pa.record_batch({name: pa.ListArray.from_arrays(begins, pa.array(column, pa.int32()))
                                   for name, column in zip(("places", "times"), columns)})

    texts = stage(docs.select(F.col("text").cast("string"))
                  .mapInArrow(counted, "places array<int>, times array<int>"), "text-kinds")
    everywhere = np.array([r["trained"] for r in frequent]) + 0.5
    everywhere /= everywhere.sum()
    # Each kind starts from the text that the kinds before it explain worst.
    weights = np.zeros((len(frequent), 0))
    for _ in range(KINDS):
        places, times = _least_explained(texts, weights)
        own = 50 * everywhere
        own[places] += times
        weights = np.column_stack([weights, np.log(own / own.sum() / everywhere)])
    for _ in range(KIND_ROUNDS):
        own = _kind_words(texts, weights) + 50 * everywhere[:, None]
        before, weights = weights, np.log(own / own.sum(axis=0) / everywhere[:, None])
        if np.array_equal(before, weights):
            break
    kinds.weights = weights
    return kinds


def _word_counts(docs: DataFrame, kinds: Kinds) -> DataFrame:
    """Each distinct word with its occurrences in training texts, by kind, and in all texts.

    The end of a text counts as the word of a single space.
    """
    sent = sent_to_workers(docs.sparkSession, kinds)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _joined(batches):
            words = read_words(batch["text"])
            apart = batch["apart"].to_numpy(zero_copy_only=False)
            kind = np.where(apart, KINDS, sent().of_texts(words, len(apart)))  # the last one for texts held out
            ends = np.bincount(kind, minlength=KINDS + 1)
            many = max(1, len(words.distinct))
            times = np.bincount(kind[words.text] * many + words.number)
            used = np.flatnonzero(times)
            yield pa.record_batch({
                "word": pa.concat_arrays([words.distinct.take(pa.array(used % many)),
                                          pa.array([b" "] * len(ends), pa.binary())]),
                "kind": pa.array(np.concatenate([used // many, np.arange(len(ends))]), pa.int32()),
                "times": pa.array(np.concatenate([times[used], ends]))})

    def times(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("times")).otherwise(0))

    return (docs.select(F.col("text").cast("string"), "apart")
            .mapInArrow(counted, "word binary, kind int, times long").groupBy("word")
            .agg(F.sum("times").alias("everywhere"), times(F.col("kind") < KINDS).alias("trained"),
                 *[times(F.col("kind") == k).alias(f"trained_{k}") for k in range(KINDS)]))


def _fitted_lattice(words: DataFrame, pieces: Sequence[bytes]) -> Lattice:
    """Piece weights fitted to the distinct training words."""
    lattice = Lattice(pieces)
    for _ in range(FITTING_ROUNDS):
        sent = sent_to_workers(words.sparkSession, lattice)

        def expected(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(pieces) + 1)
            for batch in batches:
                if batch.num_rows:
                    counts += sent().expected(batch["word"].to_pylist())
            used = np.flatnonzero(counts)
            yield pa.record_batch({"piece": pa.array(used, pa.int32()), "uses": pa.array(counts[used])})

        counts = np.zeros(len(pieces) + 1)
        for row in (words.where("trained > 0").select("word").mapInArrow(expected, "piece int, uses double")
                    .groupBy("piece").agg(F.sum("uses").alias("uses")).collect()):
            counts[row["piece"]] = row["uses"]
        lattice.fit(counts)
    return lattice


def _most_frequent(words: DataFrame) -> DataFrame:
    """At most ``FREQUENT_WORDS`` rows, those with the greatest ``everywhere``.

    The limit falls between powers of the eighth root of 2, so the words are
    counted by power and never sorted.
    """
    power = F.floor(F.log2("everywhere") * 8)
    least, taken = None, 0
    for row in words.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():
        taken += row["count"]
        if taken > FREQUENT_WORDS:
            break
        least = row["power"]
    return words.where(power >= least) if least is not None else words.limit(0)


def text_probabilities(docs: DataFrame, held_out: Column, piece_model: str) -> DataFrame:
    """Log10 probability of each whole text, learnt from the rows not ``held_out``.

    ``docs`` needs ``doc_id`` and ``text``; ``held_out`` is a condition on its
    columns, null meaning false; ``piece_model`` is a SentencePiece file, read
    where this function is called. Words are runs of anything but white space,
    with a-z for A-Z, and each text ends with one end token.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens met in
    training), ``train_tokens`` (of all training texts), ``base_score`` (each
    token by its smoothed training count alone) and ``score`` (the lattice
    model). A null text counts as empty: one end token. Repeated rows each
    have theirs. Without training texts every word is spelt.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("apart"))
    counts = stage(_word_counts(docs, text_kinds(docs)), "word-counts")
    trained = ["trained", *(f"trained_{k}" for k in range(KINDS))]
    sums = counts.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(f"{c}_tokens") for c in trained],
        *[F.count_if(F.col(c) > 0).alias(f"{c}_types") for c in trained],
        F.count_if(F.col("trained") == 1).alias("once"),
        F.count_if(F.col("trained") == 2).alias("twice")).first()
    tokens, *kind_tokens = (sums[f"{c}_tokens"] for c in trained)
    types, *kind_types = (sums[f"{c}_types"] for c in trained)
    discount = min(0.95, max(0.1, sums["once"] / max(1, sums["once"] + 2 * sums["twice"])))
    words = counts.where(F.col("word") != F.lit(b" "))
    lattice = _fitted_lattice(words, vocabulary_pieces(piece_model))
    sent = sent_to_workers(docs.sparkSession, lattice)
    values = ["known", "base", *(f"score_{k}" for k in range(KINDS))]

    def valued(count: np.ndarray, spelt: np.ndarray) -> np.ndarray:
        """The columns ``values`` of words with the given counts (all, by kind) and spellings."""
        new = discount * types / tokens if tokens else 1.0
        general = np.maximum(count[0] - discount, 0) / max(tokens, 1) + new * np.exp(spelt)
        with np.errstate(divide="ignore"):
            # Very long new words have a logarithm, but no probability above 0.
            rest = np.where(count[0] > 0, np.log10(general), np.log10(new) + spelt / np.log(10))
        out = [count[0] > 0, np.log10((count[0] + 0.5) / (tokens + 0.5 * (types + (not tokens) + 1)))]
        for own, n, distinct in zip(count[1:], kind_tokens, kind_types):
            back = np.log10(discount * distinct / n) + rest if n else rest
            met = np.maximum(own - discount, 0) / max(n, 1)
            out.append(np.where(own > 0, np.log10(np.maximum(met, 1e-300) + 10 ** back), back))
        return np.array(out, dtype=np.float64)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = valued(np.array([batch[c].to_numpy() for c in trained]),
                               sent().spelling(batch["word"].to_pylist()))
                yield pa.record_batch({"word": batch["word"], "everywhere": batch["everywhere"],
                                       **dict(zip(values, map(pa.array, found)))})

    scores = stage(words.mapInArrow(
        scored, "word binary, everywhere long, " + ", ".join(f"{v} double" for v in values)), "word-scores")
    frequent = _most_frequent(scores).collect()
    ends = counts.where(F.col("word") == F.lit(b" ")).first()
    end = valued(np.array([[ends[c] if ends else 0] for c in trained]), np.array([-np.inf if tokens else 0.0]))[:, 0]
    # The share of each kind among training texts, with one more text for each.
    texts = np.array([ends[c] if ends else 0 for c in trained[1:]]) + 1.0
    end[2:] += np.log10(texts / texts.sum())
    table = sent_to_workers(docs.sparkSession, (
        pa.array([bytes(r["word"]) for r in frequent], pa.binary()),
        np.array([[r[v] for r in frequent] for v in values])))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per text with its frequent words summed, and one per rarer word in it."""
        frequent, known = table()
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            words, n = read_words(batch["text"]), batch.num_rows
            at = places_in(frequent, words.distinct)[words.number]
            right, share = recalled(words.number, words.text)

            def summed(which: np.ndarray, amounts: np.ndarray) -> np.ndarray:
                return np.bincount(words.text[which], amounts, n)

            common, plain = np.flatnonzero(at >= 0), np.flatnonzero((at >= 0) & ~right)
            again, missed = np.flatnonzero(right), np.flatnonzero(~right & (share > 0))
            left = summed(missed, np.log10(1 - share[missed]))
            own = [summed(common, column[at[common]]) + e for column, e in zip(known[:2], end)]
            for column, e in zip(known[2:], end[2:]):
                # Recalled words: their share, plus what is left times their own probability.
                itself = np.zeros(len(again))
                met = at[again] >= 0
                itself[met] = 10 ** column[at[again[met]]]
                own.append(summed(plain, column[at[plain]]) + e + left
                           + summed(again, np.log10(share[again] + (1 - share[again]) * itself)))
            own.append(np.bincount(words.text, minlength=n) + 1.0)
            rows = np.arange(row, row + n)
            row += n
            yield pa.record_batch({
                "row": pa.array(rows), "doc_id": batch["doc_id"], "held_out": batch["apart"],
                # No word holds a space, so this key meets none.
                "rare": pa.array([b" %d" % i for i in rows.tolist()], pa.binary()),
                "times": pa.array(np.zeros(n, np.int64)), "scored": pa.array(np.zeros(n, np.int64)),
                "own": pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * len(own), pa.int32()),
                                                pa.array(np.column_stack(own).ravel()))})
            others, many = np.flatnonzero(at < 0), max(1, len(words.distinct))
            cells, cell = np.unique(words.text[others] * many + words.number[others], return_inverse=True)
            yield pa.record_batch({
                "row": pa.array(rows[cells // many]), "doc_id": pa.nulls(len(cells), batch["doc_id"].type),
                "held_out": pa.nulls(len(cells), pa.bool_()), "rare": words.distinct.take(pa.array(cells % many)),
                "times": pa.array(np.bincount(cell, minlength=len(cells))),
                "scored": pa.array(np.bincount(cell[~right[others]], minlength=len(cells))),
                "own": pa.nulls(len(cells), pa.list_(pa.float64()))})

    kind = dict(docs.dtypes)["doc_id"]
    parts = docs.select("doc_id", F.col("text").cast("string"), "apart").mapInArrow(looked_up, (
        f"row long, doc_id {kind}, held_out boolean, rare binary, times long, scored long, own array<double>"))

    def total(name: str) -> Column:
        times = F.col("scored" if name.startswith("score") else "times")
        return F.sum(F.coalesce(F.col("own")[values.index(name)], times * F.coalesce(name, F.lit(0))))

    sums_by_text = (parts.join(scores.drop("everywhere").withColumnRenamed("word", "rare"), "rare", "left")
                    .groupBy("row").agg(
                        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"),
                        F.max(F.col("own")[len(values)]).cast("long").alias("n_tokens"),
                        *[total(v).alias(v) for v in values]))
    best = F.greatest(*values[2:])
    over_kinds = sum((F.pow(F.lit(10.0), F.col(v) - best) for v in values[2:]), F.lit(0.0))
    return sums_by_text.select(
        "doc_id", "held_out", "n_tokens", F.col("known").cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"),
        (best + F.log10(over_kinds)).alias("score"))
