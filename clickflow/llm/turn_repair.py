"""Repairs conversations whose turns are missing, repeated, cut off or out of role.

A sound conversation is an optional system turn, then user and assistant in
alternation, the assistant last. Turns are aligned to that pattern by edit
distance (Wagner-Fischer): one column for each length of the pattern, so the
last row holds the price of every length at once, and only cells within reach
of a repair already known (Ukkonen's band). Of equally cheap repairs the one
whose audit, a letter for each edit, sorts first is taken.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What an edit costs: keep, give another role, delete, insert; and a cut-off turn that stays.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}
NEXT = {"": "u", "s": "u", "a": "u", "u": "a"}
# A turn that must go. Others are the initial of their role, "o" if it is none
# of the pattern's, as a capital if the turn is cut off.
DROP = "x"
# Long conversations are aligned in pieces, so that their cost grows with their length.
PIECE = 32

INK = re.compile(r"[^\x20\x09-\x0D]")
SPACE = " \t\n\x0b\x0c\r"
REPAIRED = """turns bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint,
    illegal bigint, cost bigint, audit string, repaired array<struct<role:string,text:string>>"""

Repair = tuple[int, str]


def _reach(turns: str, first: str) -> int | None:
    """Cost of one repair, for either role at its end; None if no turn can be the first.

    It gives each turn the role that is due; two inserted turns set the end right.
    """
    cost, due = 2 * INSERT, first
    for turn in turns:
        if turn == DROP or (due == "s" and turn.lower() != "s"):
            cost += DELETE
        else:
            cost += (turn.lower() != due) * REROLE + turn.isupper() * CUT_OFF
            due = NEXT[due]
    return None if due == "s" else cost


def alignments(turns: str, first: str) -> dict[str, Repair]:
    """Cheapest repair of ``turns`` to a pattern beginning with role ``first``, by last role."""
    reach = _reach(turns, first)
    if reach is None:
        return {}
    pattern = [first]
    while len(pattern) <= len(turns) + reach // INSERT:
        pattern.append(NEXT[pattern[-1]])
    above: dict[int, Repair] = {0: (0, "")}
    for length in range(1, reach // INSERT + 1):
        if first != "s":  # a system turn is never made up
            above[length] = (length * INSERT, "I" * length)
    for row, turn in enumerate(turns, 1):
        cells: dict[int, Repair] = {}
        for length in range(max(0, row - reach // DELETE), row + reach // INSERT + 1):
            found = []
            if length in above:
                cost, audit = above[length]
                found.append((cost + DELETE, audit + "D"))
            role = pattern[length - 1] if length else None
            if length - 1 in above and turn != DROP:
                cost, audit = above[length - 1]
                cost += turn.isupper() * CUT_OFF
                if turn.lower() == role:
                    found.append((cost + KEEP, audit + "K"))
                elif role != "s":
                    found.append((cost + REROLE, audit + "R"))
            if length - 1 in cells and role != "s":
                cost, audit = cells[length - 1]
                found.append((cost + INSERT, audit + "I"))
            if found:
                cells[length] = min(found)
        above = cells
    best: dict[str, Repair] = {}
    for length, repair in above.items():
        if length:
            role = pattern[length - 1]
            best[role] = min(repair, best.get(role, repair))
    if first == "s":  # the one pattern of a single turn may lie outside the band
        best["s"] = min((len(turns) * DELETE - DELETE + turn.isupper() * CUT_OFF,
                         "D" * i + "K" + "D" * (len(turns) - i - 1))
                        for i, turn in enumerate(turns) if turn.lower() == "s")
    return best


def cheapest_repair(turns: str, known: dict[tuple[str, str], dict[str, Repair]]) -> Repair:
    """Cost and audit of the cheapest repair of a whole conversation.

    Pieces are joined by the last role before and behind them. Two repairs of
    the same turns that cost the same never begin one with the other, so the
    best up to a piece stays the best, whatever follows. ``known`` keeps the
    alignments of pieces met before.
    """
    paths: dict[str, Repair] = {"": (0, "")}
    for at in range(0, len(turns), PIECE):
        piece = turns[at:at + PIECE]
        reached: dict[str, Repair] = {}
        for role, (cost, audit) in paths.items():
            moves = [(role, (len(piece) * DELETE, "D" * len(piece)))]
            for first in ("u", "s") if role == "" else (NEXT[role],):
                if (piece, first) not in known:
                    known[piece, first] = alignments(piece, first)
                moves += known[piece, first].items()
            for last, (more, edits) in moves:
                path = (cost + more, audit + edits)
                reached[last] = min(path, reached.get(last, path))
        paths = reached
    return min(paths[role] for role in ("", "a") if role in paths)


def _edited(turns: Sequence[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The turns that the edits of ``audit`` leave."""
    left, role, repaired = iter(turns), "", []
    for edit in audit:
        old_role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        role = "s" if edit == "K" and role == "" and old_role[:1] == "s" else NEXT[role]
        repaired.append({"role": old_role if edit == "K" else ROLES[role], "text": text})
    return repaired


def _faults(turns: Sequence[tuple[str, str]]) -> tuple[str, dict[str, int]]:
    """Each turn as a letter for the alignment, and how often each fault occurs."""
    seen, letters = set(), []
    found = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
    before = None
    for role, text in turns:
        initial = role[:1]
        letter = initial if initial in ("s", "u", "a") else "o"
        if not INK.search(text):
            found["blank"] += 1
            letter = DROP
        elif (role, text) in seen:
            found["duplicate"] += 1
            letter = DROP
        elif text.rstrip(SPACE)[-1] not in ".!?":
            found["truncated"] += 1
            letter = letter.upper()
        seen.add((role, text))
        found["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        letters.append(letter)
    return "".join(letters), found


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text), repaired.

    Blank turns and turns said before with the same role are deleted; a turn
    that does not end with a full stop, exclamation or question mark counts as
    cut off, which costs a little if it stays. Returns ``conv_id``, ``turns``
    (how many there were), ``gaps`` (numbers missing between the smallest and
    largest turn), the number of ``blank``, ``duplicate`` and ``truncated``
    turns, each turn counting for its first fault, of ``illegal`` neighbours,
    the ``cost`` of the repair, its ``audit`` (K kept, R other role, D deleted,
    I inserted, in order) and the ``repaired`` turns.

    Turns are ordered by ``turn``, null first, then by role and text. A null
    role or text is read as one space. Turns without ``conv_id`` form one
    conversation. Other columns are ignored. A conversation is one training
    example and one row of the result, so its turns meet in one task.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    gathered = (turns.select("conv_id", F.struct(F.col("turn").cast("long").alias("turn"), role, text)
                             .alias("said"))
                .groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[str, str], dict[str, Repair]] = {}
        for batch in batches:
            rows = []
            for said in batch["said"].to_pylist():
                pairs = [(t["role"], t["text"]) for t in said]
                numbers = {t["turn"] for t in said} - {None}
                letters, faults = _faults(pairs)
                cost, audit = cheapest_repair(letters, known)
                rows.append({"turns": len(said), "gaps": max(numbers) - min(numbers) + 1 - len(numbers)
                             if numbers else 0, **faults, "cost": cost, "audit": audit,
                             "repaired": _edited(pairs, audit)})
                if len(known) > 100_000:
                    known.clear()
            made = pa.RecordBatch.from_pylist(rows, schema=kinds)
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *made.columns],
                                             names=["conv_id", *kinds.names])

    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    kinds = pa.schema([*((n, pa.int64()) for n in ("turns", "gaps", "blank", "duplicate", "truncated",
                                                   "illegal", "cost")),
                       ("audit", pa.string()), ("repaired", pa.list_(turn))])
    return gathered.mapInArrow(repaired, f"conv_id {dict(turns.dtypes)['conv_id']}, {REPAIRED}")
