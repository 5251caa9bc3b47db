"""Personal data in texts: spans by rule, and more found by boosted trees.

Rules with exact formats and checksums find emails, network addresses, payment
cards and phone numbers. Wider patterns propose further, partly overlapping
spans: numbers that a rule lost in a longer run of digits, spelt-out
addresses, keys and tokens. Those that a strict rule confirms are added.
Gradient-boosted trees judge the others by format and context, and a threshold
calibrated on spans kept apart decides which are added.

The trees learn from the corpus itself: the confirmed proposals of all texts
are positive examples, the others are negative. Proposals with equal features
are one weighted example. The fitted trees become a SQL expression, so texts
never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.spans import computed, cut, in_blocks, pieces, running
from clickflow.session import stage

KINDS = ("email", "ip", "card", "phone", "secret")

# Runs are entered at their start only and never given back, so a search takes
# time in proportion to the text.
RULES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSALS = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}+ ?[(\[]at[)\]] ?[\w-]{1,63}+(?: ?[(\[]dot[)\]] ?|\.)[\w-]{2,63}+",
    "card": r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
    "phone": r"(?<![0-9.])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.])",
    "secret": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}+",
}
SECRET_CONTEXT = r"(?i)(?:token|key|secret|passw(?:or)?d|credential)s?[\"']? ?[:=] ?[\"']?$"
CONTACT_CONTEXT = r"(?i)(?:phone|tel|call|mobile|fax|card|visa|account|mail|contact)\W*$"
CONTEXT_CHARS = 24
EXAMPLES_A_TASK = 50_000

SPANS = "array<struct<kind:string,start:int,end:int,found:string>>"
FEATURES = ("kind", "length", "digits", "capitals", "marks", "distinct", "luhn", "plus",
            "secret_context", "contact_context", "quoted")


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Spans of the leftmost matches of a pattern, in code points, end exclusive."""
    def placed(m: Column) -> Column:
        # Each match ends where the gaps and matches up to it end.
        sizes = F.zip_with(m["gaps"], m["found"], lambda gap, f: F.length(gap) + F.length(f))
        ends = F.zip_with(running(sizes, lambda a, b: a + b), sizes, lambda before, size: before + size)
        return F.zip_with(ends, m["found"], lambda end, f: F.struct(
            F.lit(kind).alias("kind"), (end - F.length(f)).alias("start"), end.alias("end"),
            f.alias("found"))).cast(SPANS)

    return computed(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, computed(F.struct(
            F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gaps"), found.alias("found")), placed))
        .otherwise(F.array().cast(SPANS)))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(?:\.|$)){4}$")
    if kind == "card":
        return F.call_function("luhn_check", _digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(8, 15)
    return F.lit(True)


def rule_spans(text: Column) -> Column:
    """Spans found by the rules, by kind and then start; invalid matches are dropped."""
    def valid(kind: str, pattern: str) -> Column:
        return F.filter(_matches(text, pattern, kind), lambda s: _valid(kind, s["found"]))

    return F.concat(*[valid(kind, pattern) for kind, pattern in RULES.items()])


def _proposed(text: Column) -> Column:
    """Proposed spans with the text before them and the character behind them."""
    def with_context(t: Column) -> Column:
        return F.transform(t["spans"], lambda s: F.struct(
            s["kind"], s["start"], s["end"], s["found"],
            cut(t["pieces"], F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)),
                F.least(s["start"], F.lit(CONTEXT_CHARS))).alias("before"),
            cut(t["pieces"], s["end"], F.lit(1)).alias("after")))

    spans = F.concat(*[_matches(text, pattern, kind) for kind, pattern in PROPOSALS.items()])
    return computed(spans, lambda found: computed(F.struct(
        found.alias("spans"), F.when(F.size(found) > 0, pieces(text)).alias("pieces")), with_context))


def _features(s: Column) -> dict[str, Column]:
    found, digits = s["found"], _digits(s["found"])
    number = {
        "kind": F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]),
        "length": F.length(found),
        "digits": F.length(digits),
        "capitals": F.length(F.regexp_replace(found, "[^A-Z]", "")),
        "marks": F.length(F.regexp_replace(found, "[A-Za-z0-9]", "")),
        "distinct": F.size(F.array_distinct(F.split(found, ""))),
        "luhn": F.coalesce(F.call_function("luhn_check", digits), F.lit(False)),
        "plus": found.startswith("+"),
        "secret_context": s["before"].rlike(SECRET_CONTEXT),
        "contact_context": s["before"].rlike(CONTACT_CONTEXT),
        "quoted": s["after"].isin('"', "'"),
    }
    return {name: value.cast("double") for name, value in number.items()}


def _confirmed(s: Column) -> Column:
    """Whether a strict rule vouches for a proposal."""
    digits = _digits(s["found"])
    return (F.when(s["kind"] == "card", F.call_function("luhn_check", digits))
            .when(s["kind"] == "phone", s["found"].startswith("+")
                  | s["before"].rlike(CONTACT_CONTEXT))
            .when(s["kind"] == "secret", s["before"].rlike(SECRET_CONTEXT)
                  & (F.length(digits) > 0))
            .otherwise(F.lit(True)))


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as nested (feature, threshold, left, right) tuples, and their cut-off."""

    trees: tuple
    weights: tuple
    threshold: float

    def margin(self, features: Mapping[str, Column]) -> Column:
        def value(node: tuple | float) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(features[FEATURES[feature]] <= threshold, value(left)).otherwise(value(right))

        total = F.lit(0.0)
        for weight, tree in zip(self.weights, self.trees):
            total = total + F.lit(weight) * value(tree)
        return total


def _tree(node) -> tuple | float:
    """A fitted tree's JVM node and all below it as plain values."""
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    split = node.split()
    return (int(split.featureIndex()), float(split.threshold()), _tree(node.leftChild()),
            _tree(node.rightChild()))


def train_span_model(docs: DataFrame, precision: float = 0.98) -> SpanModel | None:
    """Fit the trees to the proposals in all documents.

    A fifth of the proposals is kept apart, and the threshold is the least
    margin at which the share of confirmed ones among them reaches
    ``precision``. None if the others are all confirmed or all not, so that
    there is nothing to tell apart.
    """
    found = docs.where("text is not null").select(F.explode(_proposed(F.col("text").cast("string"))).alias("s"))
    columns = ["label", "apart", *FEATURES]
    # Sorted, so that the trees do not depend on the order in which a shuffle delivers rows.
    rows = stage(found.select(
        F.coalesce(_confirmed(F.col("s")), F.lit(False)).cast("double").alias("label"),
        (F.pmod(F.xxhash64("s"), F.lit(5)) == 0).alias("apart"),
        *[c.alias(name) for name, c in _features(F.col("s")).items()])
        .groupBy(*columns).agg(F.count("*").cast("double").alias("times"))
        .sortWithinPartitions(*columns), "span-examples")
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        rows.coalesce(2 + rows.count() // EXAMPLES_A_TASK))
    taught = rows.where("not apart")
    if taught.select("label").distinct().count() < 2:
        return None
    fitted = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=9, weightCol="times").fit(taught)
    model = SpanModel(tuple(_tree(t._java_obj.rootNode()) for t in fitted.trees),
                      tuple(fitted.treeWeights), 0.0)
    margins = (rows.where("apart").groupBy(
        F.round(model.margin({f: F.col(f) for f in FEATURES}), 3).alias("margin"))
        .agg(F.sum(F.col("label") * F.col("times")).alias("good"), F.sum("times").alias("all"))
        .orderBy(F.desc("margin")).collect())
    good = total = 0.0
    threshold = 0.0
    for row in margins:
        good, total = good + row["good"], total + row["all"]
        if row["margin"] > 0 and good >= precision * total:
            threshold = row["margin"] - 0.0005
    return SpanModel(model.trees, model.weights, threshold)


def with_personal_data(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """``docs`` with the columns ``rule_spans`` and ``spans``.

    Each is an array of (kind, start, end, found), positions in code points,
    end exclusive, ordered by kind (email, ip, card, phone, secret) and start.
    ``spans`` holds those of the rules and the proposals that no rule's span
    overlaps and that are confirmed or accepted by the model. A null text has
    none. Existing columns of these names are replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.drop("rule_spans", "spans").withColumn("rule_spans", rule_spans(text))

    def taken(s: Column) -> Column:
        confirmed = F.coalesce(_confirmed(s), F.lit(False))
        return confirmed if model is None else confirmed | (model.margin(_features(s)) >= model.threshold)

    def overlap(r: Column, s: Column) -> Column:
        return (r["start"] < s["end"]) & (s["start"] < r["end"])

    # Blocks of spans are looked into only where they reach the proposal.
    ruled = F.transform(in_blocks(F.col("rule_spans")), lambda b: F.struct(
        F.array_min(F.transform(b, lambda r: r["start"])).alias("start"),
        F.array_max(F.transform(b, lambda r: r["end"])).alias("end"), b.alias("spans")))
    accepted = computed(ruled, lambda blocks: F.filter(_proposed(text), lambda s: taken(s) & ~F.exists(
        blocks, lambda b: overlap(b, s) & F.exists(b["spans"], lambda r: overlap(r, s)))))
    added = F.transform(accepted, lambda s: F.struct(s["kind"], s["start"], s["end"], s["found"]))
    order = F.array(*map(F.lit, KINDS))
    ranked = F.transform(F.concat("rule_spans", added.cast(SPANS)), lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("rank"), s["start"], s["end"], s["kind"], s["found"]))
    return docs.withColumn("spans", F.transform(F.array_sort(ranked), lambda s: F.struct(
        s["kind"], s["start"], s["end"], s["found"])))


def redacted(text: Column | str, spans: Column | str) -> Column:
    """The text with each span replaced by its kind in brackets, such as ``[email]``.

    Where spans overlap, the first one stands for all that it reaches into.
    """
    text, spans = (F.col(c) if isinstance(c, str) else c for c in (text, spans))

    def replaced(t: Column) -> Column:
        # ``done`` is how far the spans before reach.
        parts = F.zip_with(t["spans"], running(F.transform(t["spans"], lambda s: s["end"]),
                                               lambda a, b: F.greatest(a, b)),
                           lambda s, done: F.when(s["start"] >= done, F.concat(
                               cut(t["pieces"], done, s["start"] - done), F.lit("["), s["kind"], F.lit("]")))
                           .otherwise(F.lit("")))
        end = F.array_max(F.transform(t["spans"], lambda s: s["end"]))
        return F.concat(F.array_join(parts, ""), F.substring(text, end + 1, F.length(text)))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    return F.when(F.size(spans) > 0, computed(F.struct(
        ordered.alias("spans"), pieces(text).alias("pieces")), replaced)).otherwise(text)
