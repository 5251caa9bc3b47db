"""Corpus operators against brute force, round trips and held-out labels, on made-up rows."""

import os
import random
import re
import tracemalloc
import weakref
import zlib
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickflow.llm.chat_format import (
    PARTS, format_conversations, loss_text, read_turns, text_part,
)
from clickflow.llm.decontamination import benchmark_copies, without_benchmark_copies
from clickflow.llm.lattice_model import Lattice, read_words, recalled, text_kinds, text_probabilities
from clickflow.llm.near_duplicates import _links, near_duplicate_components, without_near_duplicates
from clickflow.llm.packing import choose_cuts, pack_documents
from clickflow.llm.page_text import extract_main_text, page_blocks, shared_lines
from clickflow.llm.personal_data import redacted, train_span_model, with_personal_data
from clickflow.llm.phrase_fingerprints import likeness, phrase_ends, with_fingerprints
from clickflow.llm.quality import train_quality, with_quality
from clickflow.llm.spans import cut, pieces, running
from clickflow.llm.toxicity import train_toxicity, with_toxicity
from clickflow.llm.workers import once_per_process

SCHEMA = "doc_id long, text string, score string, spans string, key string, block string"
WORDS = [a + b for a in "ba ke lo mi nu ta re so".split() for b in "rin dal tor vex pim gos".split()]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Ordinary, copied, edited, empty, blank, null, repeated and very long texts."""
    rng = random.Random(1)
    rows = [(i, prose(rng, rng.randrange(5, 90))) for i in range(60)]
    long = prose(rng, 200).split()
    for i in range(60, 75):
        edited = list(long)
        edited[rng.randrange(200)] = "changed%d" % i
        rows.append((i, " ".join(edited)))
    rows += [(80, rows[3][1]), (81, rows[3][1].upper()), (82, ""), (83, "  \n"), (84, None),
             (85, "one"), (85, "one"), (86, "x" * 200_000), (87, "y " * 50_000), (None, rows[4][1]),
             (88, rows[5][1]), (88, rows[6][1])]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts beside columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_components_match_brute_force(docs, texts, none):
    got = near_duplicate_components(docs, 3, 85).collect()
    sets = [(i, shingles(t, 3)) for i, t in texts if i is not None]
    parent = {i: i for i, _ in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for (i, a), (j, b) in combinations(sets, 2):
        if a & b and 100 * len(a & b) >= 85 * len(a | b):
            low, high = sorted((root(i), root(j)))
            parent[high] = low
    assert len(got) == len(texts)
    for r in got:
        assert r["component_id"] == (None if r["doc_id"] is None else root(r["doc_id"]))
        assert r["kept"] == (r["component_id"] == r["doc_id"])
    kept = without_near_duplicates(docs, 3, 85)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted({root(i) for i, _ in sets})
    assert ids.count(None) == 1
    assert near_duplicate_components(none).count() == without_near_duplicates(none).count() == 0


def test_packing_keeps_every_token_once(docs, texts, none):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    pieces = pack_documents(docs, tokenizer("word_bpe_49k.json"), length=64).collect()
    want = sorted(np.array(whole.encode(t or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
                  for _, t in texts)
    found, held = [], b""
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["start"] * 4 == len(held) and len(p["token_ids"]) == 4 * p["length"]
        held += p["token_ids"]
        if len(held) == 4 * p["doc_tokens"]:
            found.append(held)
            held = b""
    assert sorted(found) == want
    sequences = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(sequences.values()) <= 64
    assert pack_documents(none, tokenizer("word_bpe_49k.json")).count() == 0


def test_cuts_cost_least():
    rng = random.Random(2)
    for _ in range(60):
        places = sorted(rng.sample(range(1, 40), 12)) + [40]
        penalties = [rng.randrange(6) for _ in places]

        def cost(cuts, places=places, penalties=penalties):
            ends = [0, *(places[c] for c in cuts)]
            sizes = np.diff(ends)
            return (sum(10 - s for s in sizes) + sum(penalties[c] for c in cuts)
                    if ends[-1] == 40 and max(sizes) <= 10 else 10 ** 9)

        if max(np.diff([0, *places])) <= 10:
            best = min(cost(c) for n in range(4, 9) for c in combinations(range(13), n))
            assert cost(choose_cuts(places, penalties, 10, final=True)) == best


@pytest.fixture(scope="module")
def labelled(spark):
    """Made up for the test: shouting is poor quality, a made-up insult is toxic."""
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        words = prose(rng, rng.randrange(10, 60)).split()
        poor, toxic = i % 4 == 0, i % 3 == 0
        if toxic:
            words[rng.randrange(len(words))] = "zgrunk" + rng.choice(["", "s", "y", "er", "le", "ish"])
        rows.append((i, " ".join(w.upper() + "!!" if poor else w for w in words)))
        labels.append((i, int(not poor), int(toxic)))
    return (spark.createDataFrame(rows, "doc_id long, text string"),
            spark.createDataFrame(labels + [(None, 1, 1), (9999, None, None)],
                                  "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("train, score, label", [(train_quality, with_quality, "quality"),
                                                 (train_toxicity, with_toxicity, "toxic")])
def test_classifiers_on_held_out_texts(labelled, docs, none, train, score, label):
    texts, labels = labelled
    model = train(texts, labels.where("doc_id % 5 != 0 or doc_id is null"))
    rows = score(texts, model, "p").where("doc_id % 5 = 0").join(labels, "doc_id").collect()
    assert np.mean([(r["p"] >= 0.5) == r[label] for r in rows]) > 0.95
    scored = score(docs, model)
    assert scored.columns == [c for c in docs.columns if c != "score"] + ["score"]
    assert all(0 <= r["score"] <= 1 for r in scored.collect())
    assert score(none, model).count() == 0
    assert train(texts, labels.limit(0)) is None and score(docs, None).count() == docs.count()


def test_lattice_sums_over_all_segmentations():
    lattice = Lattice([b"ab", b"a", b"b", b"ba", b"aba", *(bytes([c]) for c in range(99, 256))])
    weight = dict(zip((b"ab", b"a", b"b", b"ba", b"aba"), np.exp(lattice.weights)))

    def total(word):
        return 1.0 if not word else sum(p * total(word[len(s):]) for s, p in weight.items()
                                        if word.startswith(s))

    end = np.exp(lattice.weights[-1])
    words = [b"a", b"abab", b"babaab", b"ab" * 40]
    want = [np.log(total(w) * end / (1 - end)) for w in words[:3]]
    assert np.allclose(lattice.spelling(words)[:3], want)
    uses = lattice.expected([b"abab"])
    assert uses[-1] == 1 and np.isclose(sum(u * len(p) for u, p in zip(uses, weight)), 4)


def test_words_and_recalls_of_many_texts_at_once():
    rng = random.Random(6)
    made = ["", None, " \t\x0b", "\n Été  A\x1fb\x0c", *(" ".join(rng.choices("aAbc", k=n)) for n in range(40))]
    words = read_words(pa.array(made, pa.string()))
    right, share = recalled(words.number, words.text)
    for i, text in enumerate(made):
        raw = (text or "").encode().lower().split()
        here = words.text == i
        assert [words.distinct[n].as_py() for n in words.number[here].tolist()] == raw
        last, want, hits = {}, [], []
        for k, word in enumerate(raw):
            pair = tuple(raw[k - 2:k]) if k > 1 else None
            want.append((last.get(pair) == word, (sum(hits) + 0.25) / (len(hits) + 1)) if pair in last else (False, 0))
            if pair in last:
                hits.append(last[pair] == word)
            if pair:
                last[pair] = word
        assert list(zip(right[here].tolist(), share[here].tolist())) == want


def test_kinds_tell_vocabularies_apart(spark):
    rng = random.Random(6)
    one, other = ([f"{stem}{i}" for i in range(30)] for stem in ("north", "south"))
    made = [" ".join(rng.choices(words, k=80)) for words in (one, other) for _ in range(40)]

    def kinds_of(texts):
        return text_kinds(spark.createDataFrame([(t, False) for t in texts], "text string, apart boolean"))

    kinds = kinds_of(made)
    found = [kinds.kind(text.encode().split()) for text in made]
    assert not set(found[:40]) & set(found[40:])
    assert kinds_of([]).kind([b"north1"]) == 0 and kinds_of([""]).kind([]) == 0


def test_rare_texts_form_a_kind_in_a_large_table(spark):
    rng = random.Random(8)
    rare = [" ".join(f"south{rng.randrange(9)}" for _ in range(60)) for _ in range(3)]
    made = [prose(rng, 40) for _ in range(6000)]
    rows = [(i, t, False) for i, t in zip([*range(6000), *range(6002, 6005)], made + rare)]
    kinds = text_kinds(spark.createDataFrame(rows, "doc_id long, text string, apart boolean"))
    found = [kinds.kind(text.encode().split()) for text in made + rare]
    assert len(set(found[6000:])) == 1 and found[6000] not in found[:6000]


def test_text_probabilities(docs, texts, none):
    model = tokenizer("piece_bpe_32k.model")
    rows = text_probabilities(docs, F.col("doc_id") % 5 == 1, model).collect()
    assert len(rows) == len(texts)
    assert all(np.isfinite(r["score"]) and r["score"] < 0 for r in rows)
    assert sorted(r["n_tokens"] for r in rows) == sorted(len((t or "").split()) + 1 for _, t in texts)
    assert text_probabilities(none, F.lit(False), model).count() == 0


def test_benchmark_copies(spark, docs, none):
    rng = random.Random(4)
    items = [prose(rng, 30) for _ in range(20)]
    words = items[1].split()
    edited = " ".join(w for i, w in enumerate(words) if i not in (7, 19)).replace(words[12], "other")
    made = spark.createDataFrame(
        [(1, prose(rng, 50) + " " + items[0].upper() + ". " + prose(rng, 20)), (2, prose(rng, 40) + " " + edited),
         (3, prose(rng, 300)), (4, None), (None, items[2])], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (100, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in benchmark_copies(made, benchmark).collect()}
    assert set(found) == {(1, 0), (2, 1), (None, 2)}
    assert (found[1, 0]["first_word"], found[1, 0]["end_word"], found[1, 0]["similarity"]) == (50, 80, 1)
    assert {r["doc_id"] for r in without_benchmark_copies(made, benchmark).collect()} == {3, 4}
    assert without_benchmark_copies(docs, benchmark).count() == docs.count()
    assert benchmark_copies(none, benchmark).count() == benchmark_copies(made, benchmark.limit(0)).count() == 0


def test_page_text(spark):
    page = "<body><div>Site name</div><div>Home | News</div><div><p>{}</p></div>{}<div>Contact</div>"
    rows = [(1, "http://h.example/a/1", page.format("First &amp; only<br>text", "")),
            (2, "http://h.example/a/2", page.format("Second", "<div class='comments'>me too</div>")),
            (3, "http://g.example/", "<nav>Menu</nav><article><h1>Title</h1><p>Bo<b>dy</b><p>End"
                                     "<form>Name</form></article><footer>Foot</footer>"),
            (4, None, None), (4, None, ""), (5, "x", "<" * 50_000), (6, "y", "<a '" * 20_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert [got[i] for i in (1, 2, 3, 4)] == ["First & only text", "Second", "Title Body End", ""]
    assert extract_main_text(pages.limit(0)).count() == 0
    assert extract_main_text(pages).count() == len(rows)


def test_template_lines_in_articles_go(spark):
    """An unmarked notice inside one article stands around those of both neighbours; marked adverts say nothing."""
    page = "<nav>Home</nav><article><h1>{0}</h1><p>Text {0}</p>{1}</article>{2}"
    letter = "<p>Get our letter</p>"
    rows = [(1, "//h/1", page.format("One", "", letter + "<div>Two</div><p class='ad'>Buy now")),
            (2, "//h/2", page.format("Two", letter + "<p>Buy now</p><p>Shared words</p>", "")),
            (3, "//h/3", page.format("Three", "<p>Shared words</p>", "<div>Two</div><p class='ad'>Buy now</p>" + letter)),
            (4, "//h/4", "<p>Get our letter</p><p>Text Four</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()} == {
        1: "One Text One", 2: "Two Text Two Buy now Shared words", 3: "Three Text Three Shared words", 4: "Text Four"}


@pytest.mark.parametrize("html, text", [
    ("<div class='content no-sidebar'><article>Body text</article></div><footer>Foot</footer>", "Body text"),
    ("<div class='search banner'><article>Body text</article></div><div>Foot</div>", "Body text"),
    ("<form><main><p>Body text</main></form>", "Body text"),
    ("<p>A long text of the page<div class='related'><article>Teaser</article></div>", "A long text of the page"),
    ("<article><p>One<p class='ad'>Buy <b>now</b><p>Two<article class='comment'>Me too</article></article>", "One Two"),
    ("<article><ul><li>One<li class='ad'>Buy<ul><li>now</ul>!<li>Two</ul>End</article>", "One Two End"),
])
def test_marks_hide_what_they_name(html, text):
    assert " ".join(page_blocks(html)[0]) == text


def test_workers_hold_little_memory():
    made = []
    for name in "abcabc":
        once_per_process(f"test {name}", lambda: made.append(name))
    assert len(made) == 6  # of three values the oldest is let go
    sets = [np.arange(i // 2, i // 2 + 50).astype(np.uint64) for i in range(200)]
    tracemalloc.start()
    found = _links(sets, np.arange(0, 200, 2), np.arange(1, 200, 2), 100)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [(i, i + 1) for i in range(0, 200, 2)]
    assert peak < 20 << 20


def test_workers_let_go_of_old_values_first():
    made: list[weakref.ref] = []
    alive = []

    def make() -> np.ndarray:
        alive.append(sum(value() is not None for value in made))
        value = np.zeros(1000)
        made.append(weakref.ref(value))
        return value

    for i in range(5):
        once_per_process(f"test value {i}", make)
    assert alive == [0, 1, 1, 1, 1]  # at most one other value while a new one is made


def test_shared_lines_are_longest():
    rng = random.Random(5)
    for _ in range(200):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(9))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in np.ndindex(len(a), len(b)):
            table[i + 1, j + 1] = (table[i, j] + 1 if a[i] == b[j]
                                   else max(table[i, j + 1], table[i + 1, j]))
        assert len(shared_lines(a, b)) == table[-1, -1]


def test_phrases_and_fingerprints(docs, none):
    for text in (b"", b"aaaaaa", b"abracadabra abracadabra"):
        known, at = set(), 0
        for end in phrase_ends(text):
            phrase = text[at:end]
            assert phrase not in known or end == len(text)
            assert len(phrase) == 1 or phrase[:-1] in known
            known.add(phrase)
            at = end
        assert at == len(text)
    prints = with_fingerprints(docs.select("doc_id", "text"), {"text": "print"})
    by_id = {r["doc_id"]: r["print"] for r in prints.collect()}
    assert by_id[3] == by_id[80] and by_id[82] == by_id[84] == ""
    pairs = prints.crossJoin(prints.where("doc_id = 60").select(F.col("print").alias("other")))
    near = {r["doc_id"]: r["near"] for r in pairs.select("doc_id", likeness("print", "other").alias("near"))
            .collect()}
    assert near[60] == 1 and near[82] == 0 and near[61] > 0.5 > near[86]
    assert with_fingerprints(none, {"text": "print"}).count() == 0


def test_personal_data(spark, docs, none):
    # Made up for the test: addresses, test card numbers and a random token.
    card = "4111111111111111"
    rows = [(i, f"see a{i}@b.example or +1 (555) 010-{1000 + i}, {card[:-1]}{i % 10} from 10.0.0.{i} "
                f"token = \"{zlib.crc32(b'%d' % i):08x}aa{i:04d}bbccddee00112233\" and plain words")
            for i in range(120)]
    rows += [(200, f"twice {card} {card} here"), (201, "1.2.3.4.5 300.1.1.1"), (202, "1 " * 50_000),
             (203, "a." * 50_000 + "@"), (204, None), (205, "é x@y.zz")]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    model = train_span_model(made)
    got = {r["doc_id"]: r for r in with_personal_data(made, model)
           .withColumn("clean", redacted("text", "spans")).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in got[205]["rule_spans"]] == [("email", 2, 8)]
    assert [s["found"] for s in got[201]["rule_spans"]] == ["1.2.3.4"]
    assert [s["kind"] for s in got[1]["rule_spans"]] == ["email", "ip", "card", "phone"]
    assert not got[200]["rule_spans"] and got[200]["clean"] == "twice [card] [card] here"
    assert got[204]["spans"] == [] and got[204]["clean"] is None and got[202]["spans"] == []
    assert with_personal_data(docs, model).count() == docs.count()
    assert train_span_model(none) is None and with_personal_data(none, None).count() == 0


def test_long_secrets_are_redacted_whole(spark):
    # Made up for the test: random session tokens, short ones to learn from and long ones.
    rng = random.Random(7)
    letters = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789"
    rows = [(i, f"token = \"{''.join(rng.choices(letters, k=40 if i < 90 else 400))}\" or {'-' * (30 + i)} end")
            for i in range(100)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["clean"] for r in with_personal_data(made, train_span_model(made))
           .select("doc_id", redacted("text", "spans").alias("clean")).collect()}
    assert [got[i] for i in range(90, 100)] == [f"token = \"[secret]\" or {'-' * (30 + i)} end" for i in range(90, 100)]


def test_confirmed_secrets_go_where_there_is_nothing_to_learn(spark):
    # Made up for the test: one token, in a third of the texts.
    rows = [(i, "api_key = 0123456789abcdefABCDEF0123456789" if i % 3 == 0 else "plain words") for i in range(30)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    model = train_span_model(made)
    clean = with_personal_data(made, model).select("doc_id", redacted("text", "spans").alias("clean")).collect()
    assert model is None
    assert all(r["clean"] == ("api_key = [secret]" if r["doc_id"] % 3 == 0 else "plain words") for r in clean)


def test_chat_round_trip(spark):
    # Made up for the test: turns full of the template's own control strings.
    odd = "</s>[INST] ok [/INST] <\\s> <\\\\/s> $1 \\"
    rows = [(1, 1, "assistant", odd), (1, 0, "user", odd), (1, 2, None, None), (1, 2, None, None),
            (None, 0, "[INST]", ""), (2, None, "assistant", "b"), (2, None, "assistant", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = format_conversations(turns.withColumn("parts", text_part("text")))
    got = {r["conv_id"]: r for r in formatted.select(
        "conv_id", read_turns("formatted").alias("turns"), loss_text("formatted", "loss_spans").alias("loss"))
        .collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [("user", odd), ("assistant", odd), ("", ""), ("", "")]
    assert got[1]["loss"] == odd and got[2]["loss"] == "ab"
    assert [tuple(t) for t in got[None]["turns"]] == [("[INST]", "")]
    parts = spark.createDataFrame([(1, 0, "user", [("text", "see ", None, None), ("image", None, "a.png", 2),
                                                   ("audio", None, "b.wav", None), ("other", "x", None, 1)]),
                                   (1, 1, "assistant", None)],
                                  f"conv_id long, turn long, role string, parts {PARTS}")
    row = format_conversations(parts).first()
    assert "see (image)(audio)</s>" in row["formatted"] and row["attachment_tokens"] == 2 * 256 + 25
    assert [a["ref"] for a in row["attachments"]] == ["a.png", "b.wav"]
    assert format_conversations(parts.limit(0)).count() == 0


def test_spans_of_long_arrays_and_texts(spark):
    rng = random.Random(11)
    for n in (0, 1, 255, 256, 257, 3000):
        numbers = [rng.randrange(50) for _ in range(n)]
        row = spark.createDataFrame([(numbers,)], "n array<int>").select(
            running(F.col("n"), lambda a, b: a + b).alias("sums"),
            running(F.col("n"), lambda a, b: F.greatest(a, b)).alias("tops")).first()
        assert row["sums"] == list(accumulate(numbers, initial=0))[:n]
        assert row["tops"] == list(accumulate(numbers, max, initial=0))[:n]
    for text in ("", "é\n", "".join(rng.choices("aé😀\n", k=5000))):
        spans = [(a, rng.randrange(len(text) - a + 1)) for a in range(0, len(text) + 1, 97)]
        got = spark.createDataFrame([(text, spans)], "t string, s array<struct<a:int,n:int>>").select(
            pieces(F.col("t")).alias("p"), "s").select(
            F.transform("s", lambda s: cut(F.col("p"), s["a"], s["n"])).alias("cut")).first()["cut"]
        assert got == [text[a:a + n] for a, n in spans]


def test_very_many_spans_in_one_text(spark):
    # Made up for the test: one text with 30,000 addresses, one conversation of 30,000 turns.
    n = 30_000
    text = " ".join(f"a{i}@b.example," for i in range(n))
    row = (with_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), None)
           .select("spans", redacted("text", "spans").alias("clean")).first())
    assert row["clean"] == " ".join(["[email],"] * n)
    assert all(text[s["start"]:s["end"]] == s["found"] for s in row["spans"])
    turns = spark.range(n).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.concat(F.lit("t"), "id").alias("text"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"))
    row = (format_conversations(turns.withColumn("parts", text_part("text")))
           .select("n_turns", loss_text("formatted", "loss_spans").alias("loss")).first())
    assert row["n_turns"] == n and row["loss"] == "".join(f"t{i}" for i in range(1, n, 2))
