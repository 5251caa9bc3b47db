"""Bounded samples of labelled texts for fitting a text classifier."""

from __future__ import annotations

from collections.abc import Sequence
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    ) -> tuple[list[str], list[int], float]:
    """Texts and 0/1 labels of at most ``per_class`` documents of each class.

    The third value is the share of 1 among all labelled documents, which a
    sample balanced by class no longer shows.

    ``labels`` holds ``doc_id`` and the column ``label``; rows without either,
    or whose label is not 0 or 1, are left out, as are null texts. Documents
    are chosen by a hash of their id, so the choice does not depend on how the
    table is partitioned. The texts come to the calling process: its memory
    has to hold twice ``per_class`` texts.
    """
    known = (labels.select("doc_id", F.col(label).cast("int").alias("_label"))
             .where("doc_id is not null").where(F.col("_label").isin(0, 1))
             .groupBy("doc_id").agg(F.max("_label").alias("_label")))
    chosen = None
    for value in (0, 1):
        few = (known.where(F.col("_label") == value)
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
        chosen = few if chosen is None else chosen.union(few)
    rows = (docs.select("doc_id", F.col("text").cast("string")).where("text is not null")
            .join(F.broadcast(chosen), "doc_id").select("text", "_label")
            .orderBy(F.xxhash64("text"), "text").collect())
    share = known.agg(F.avg("_label")).first()[0] or 0.0
    return [r["text"] for r in rows], [r["_label"] for r in rows], share


def prior_shift(labels: Sequence[int], share: float) -> float:
    """What to add to logits fitted to ``labels`` where 1 has the given ``share``."""
    ones = sum(labels)
    if not 0 < ones < len(labels) or not 0 < share < 1:
        return 0.0
    return log(share / (1 - share)) - log(ones / (len(labels) - ones))
