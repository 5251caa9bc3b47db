"""Whitening, conversation repair and shared lines against plain versions, on made-up rows."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from clickflow.llm.repeated_lines import keep_runs, without_shared_lines
from clickflow.llm.turn_repair import cheapest_repair, repair_conversations
from clickflow.llm.whitening import bidiagonalised, fit_whitening, with_whitened

# Vectors ------------------------------------------------------------------

VECTORS = "vec_id long, embedding array<float>, whitened string, _vector string, deviation int"


@pytest.fixture(scope="module")
def vectors():
    """Uneven spreads, one vector repeated many times, and vectors that cannot be used."""
    rng = np.random.default_rng(4)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=6) * [3, 2, 1, .5, .4, .1]])
            for i in range(80)]
    rows += [(100 + i, rows[0][1]) for i in range(60)]
    return rows + [(200, None), (201, [1.0, None] + [0.0] * 4), (202, [float("nan")] * 6),
                   (203, [float("inf")] + [0.0] * 5), (None, rows[5][1])]


def test_whitening_matches_eigenvectors(spark, vectors):
    rows = spark.createDataFrame([(i, v, "a", "b", 1) for i, v in vectors], VECTORS).repartition(5)
    fit = fit_whitening(rows, components=3)
    got = with_whitened(rows, fit)
    assert got.columns == ["vec_id", "embedding", "_vector", "whitened", "deviation"]
    usable = [(i, v) for i, v in vectors if v and None not in v and np.isfinite(v).all()]
    steps = np.floor(256 * np.array([v for _, v in usable])).astype(int)
    once = np.unique(steps, axis=0)
    n, sums = len(once), once.sum(axis=0)
    centred = once - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    assert (fit.n, fit.sums) == (n, sums.tolist())
    assert np.allclose(fit.variances, values[:3], rtol=1e-12)
    assert np.isclose(fit.total_variance, values.sum()) and fit.error < 1e-12
    want = (steps - sums / n) @ directions[:, :3] / np.sqrt(values[:3])
    want *= np.sign((fit.directions * directions[:, :3].T).sum(axis=1))
    found = sorted((str(r.vec_id), int(r.deviation), *r.whitened) for r in got.collect())
    deviations = ((n * steps - sums) ** 2).sum(axis=1)
    expected = sorted((str(i), int(d), *w) for (i, _), d, w in zip(usable, deviations, want))
    assert [f[:2] for f in found] == [e[:2] for e in expected]
    assert np.allclose([f[2:] for f in found], [e[2:] for e in expected], atol=1e-10)


@pytest.mark.parametrize("vectors, components, distinct", [
    ([], 0, 0), ([None], 0, 0), ([[]], 0, 0), ([[1.0, 2.0]] * 5, 0, 1),  # nothing varies
    ([[1.0, 2.0], [2.0], [3.0, 0.5]], 2, 3),  # a short one
    ([[1.0, 2.0], [2.0, 1.0], [3e38, 0.0]], 1, 3),  # beyond 64 bits, which hides all else
    ([[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]], 2, 3),  # equal variances in every direction
])
def test_odd_vectors(spark, vectors, components, distinct):
    rows = spark.createDataFrame([(v,) for v in vectors], "embedding array<float>")
    fit = fit_whitening(rows)
    assert (fit.n, len(fit.variances)) == (distinct, components)
    got = with_whitened(rows, fit).collect()
    assert len(got) == sum(v is not None for v in vectors)
    assert all(len(r.whitened) == components for r in got)


def test_deviation_stays_exact_beyond_64_bits(spark):
    big = 2.0 ** 50
    rows = spark.createDataFrame([([big],), ([-big],), ([0.0],)], "embedding array<double>")
    got = {int(r.deviation) for r in with_whitened(rows, fit_whitening(rows)).collect()}
    assert got == {0, (3 * 256 * 2 ** 50) ** 2}


@pytest.mark.parametrize("tolerance", [0.0, 1e-13])
def test_bidiagonalisation_of_deficient_matrix(tolerance):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(40, 5)) @ rng.normal(size=(5, 12))
    calls = []

    def image(y):
        calls.append(1)
        return np.append(matrix.T @ (matrix @ y), np.sum((matrix @ y) ** 2))

    values, right = bidiagonalised(image, 12, 7, tolerance)
    assert np.allclose(values, np.linalg.svd(matrix)[1][:7], atol=1e-9)
    assert np.allclose(right @ right.T, np.eye(7), atol=1e-12)
    assert len(calls) <= 12


# Turns --------------------------------------------------------------------

FOLLOWS = {"": "u", "s": "u", "a": "u", "u": "a"}


def best_by_state(turns):
    """Cheapest repair by a walk over turns that remembers only the last role."""
    def inserted(paths):
        for _ in range(3):
            for role, (cost, audit) in list(paths.items()):
                new = (cost + 2, audit + "I")
                paths[FOLLOWS[role]] = min(new, paths.get(FOLLOWS[role], new))
        return paths

    paths = inserted({"": (0, "")})
    for turn in turns:
        reached = {}
        for role, (cost, audit) in paths.items():
            moves = [(role, 3, "D")]
            if turn != "x":
                due, cut = FOLLOWS[role], turn.isupper()
                moves.append((due, cut if turn.lower() == due else 2 + cut,
                              "K" if turn.lower() == due else "R"))
                if role == "" and turn.lower() == "s":
                    moves.append(("s", cut, "K"))
            for last, more, edit in moves:
                new = (cost + more, audit + edit)
                reached[last] = min(new, reached.get(last, new))
        paths = inserted(reached)
    return min(paths[r] for r in ("", "a") if r in paths)


def test_repairs_are_cheapest_and_sort_first():
    known = {}
    for length in range(5):
        for turns in product("suaoxSA", repeat=length):
            turns = "".join(turns)
            assert cheapest_repair(turns, known) == best_by_state(turns), turns
    rng = random.Random(6)
    for _ in range(60):  # several pieces long
        turns = "".join(rng.choices("suaoxSUA", [1, 6, 6, 1, 2, 1, 1, 1], k=rng.randrange(20, 150)))
        assert cheapest_repair(turns, known) == best_by_state(turns), turns


def test_conversation_repair(spark):
    # Turns made up for the test.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Good day!"),
            (2, 5, "user", "What is rain?"), (2, 2, "user", "Hi."), (2, 7, "assistant", "Water, falling"),
            (3, None, None, None), (3, 1, "user", "Hi."), (3, 2, "user", "Hi."), (None, 1, "assistant", "Yes."),
            (4, 1, "user", "")]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows],
                                  "conv_id long, turn int, role string, text string, said string, audit string")
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert set(got) == {1, 2, 3, 4, None}
    assert (got[1].audit, got[1].cost, got[1].illegal) == ("KKK", 0, 0)
    assert [tuple(t) for t in got[1].repaired] == [r[2:] for r in rows[:3]]
    # Hi, an answer to be written, the question, and the answer cut off.
    assert (got[2].audit, got[2].cost, got[2].gaps, got[2].truncated, got[2].illegal) == ("KIKK", 3, 3, 1, 1)
    assert tuple(got[2].repaired[1]) == ("assistant", "")
    assert (got[3].blank, got[3].duplicate, got[3].audit, got[3].cost) == (1, 1, "DKDI", 8)
    assert [t.role for t in got[None].repaired] == ["user", "assistant"]
    assert (got[4].audit, got[4].repaired) == ("D", [])
    assert repair_conversations(turns.limit(0)).count() == 0


# Lines --------------------------------------------------------------------

@pytest.fixture(scope="module")
def texts():
    """A notice in many documents with other case and spaces, blank lines, odd and repeated rows."""
    rng = random.Random(7)
    notice = ["All rights reserved.", "  ALL rights Reserved.\t", "\x0ball rights reserved."]
    rows = []
    for i in range(40):
        lines = [f"line {rng.randrange(30)}" for _ in range(rng.randrange(1, 12))]
        lines.insert(rng.randrange(len(lines) + 1), notice[i % 3])
        lines += ["", "Énd", "end"] if i % 4 == 0 else []
        rows.append((i, "\n".join(lines)))
    return rows + [(50, None), (51, ""), (52, "\n\n"), (53, "All rights reserved."), (54, "énd\n" * 3000),
                   (None, "line 1\nown"), (55, "own words\nline 2"), (55, "line 2\nother words"),
                   (0, rows[0][1])]


def key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate({i: i + 32 for i in range(65, 91)})


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines_match_plain_version(spark, texts, keep_first):
    docs = spark.createDataFrame([(i, t, 1, "r", "i") for i, t in texts],
                                 "doc_id long, text string, n_lines int, runs string, _id string").repartition(4)
    distinct = sorted(set(texts), key=lambda r: (r[0] is not None, r[0] or 0))
    found = Counter(k for _, t in distinct for k in {key(line) for line in (t or "").split("\n")})
    shared = {k for k, n in found.items() if n >= 5 and len(k) >= 4}
    first = {}
    expected = Counter()
    for row in distinct:
        kept = []
        lines = (row[1] or "").split("\n")
        for at, line in enumerate(lines):
            if key(line) not in shared or (keep_first and first.setdefault(key(line), (row, at)) == (row, at)):
                kept.append(line)
        expected[row[0], "\n".join(kept), len(lines), len(lines) - len(kept)] += texts.count(row)
    got = without_shared_lines(docs, min_docs=5, min_chars=4, keep_first=keep_first)
    if not keep_first:  # which of two texts with one id comes first is open
        assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()) == expected
    else:
        kept = Counter(key(line) for r in got.dropDuplicates(["doc_id", "text"]).collect()
                       for line in r.text.split("\n"))
        assert all(kept[k] == 1 for k in shared)


def test_keep_runs_are_compressed(spark):
    rows = [(i, "a\nb\nshared\nshared\nc\nshared") for i in range(3)] + [(9, "shared"), (10, "alone")]
    runs = keep_runs(spark.createDataFrame(rows, "doc_id long, text string"), min_docs=4)
    got = {r._id: (r.dropped, [tuple(x) for x in r.runs]) for r in runs.collect()}
    assert got == {**{i: (3, [(0, 2), (4, 1)]) for i in range(3)}, 9: (1, [])}


def test_shared_lines_of_no_documents(spark):
    assert without_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
