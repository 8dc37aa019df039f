"""Repair the structure of conversations with the fewest changes.

A sound conversation has an optional system turn and then pairs of a user and an assistant
turn.  Its turns are aligned to the sound ones of every length by edit distance
(Wagner-Fischer): keep a turn (cost 0), give it another role (3), delete it (4; blank and
repeated turns must go) or insert an empty one (3); a turn that ends in the middle of a
sentence costs 3 unless it is deleted.  Sound conversations of different length end alike,
so one table, filled from the end, holds the alignments to all of them.  A simple repair
gives a first cost; cells so far off the diagonal that they cost more are left out (Ukkonen).

Only small facts of each turn are gathered by conversation; texts are joined to the edits.
One conversation is aligned in one task: its time and memory grow with its turns times its
cost, to about 40 MB for 10,000 turns of which a fifth is faulty.
"""

from __future__ import annotations

from collections.abc import Iterator
import hashlib
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstage.session import stored

INSERT, REROLE, DELETE, CUT_OFF = 3, 3, 4, 3
_FAR = 1 << 29
_SPACE = " \\t\\n\\u000B\\f\\r"
LEGAL = {"su", "ua", "au"}
PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` in their order, as ``place`` from 0 in each conversation: by ``turn`` (nulls first), then role and text."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    plain = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    return plain.withColumn("place", F.row_number().over(order).cast("long") - 1)


def _first_cost(initials: str, gone: list[bool], ends: list[int]) -> int:
    """Cost of a simple repair: insert the turn that is missing before each one."""
    cost, due = 0, "u"
    for role, drop, end in zip(initials, gone, ends):
        if drop:
            cost += DELETE
            continue
        cost += end + (0 if role == due else INSERT if role in "ua" else REROLE)
        if role == due or role not in "ua":
            due = "a" if due == "u" else "u"
    return min(cost + (INSERT if due == "a" else 0), DELETE * len(gone))


def cheapest_edits(initials: str, gone: list[bool], cut_off: list[bool]) -> tuple[int, str]:
    """The cost and the audit of the cheapest repair of a conversation.

    ``initials`` are those of the turns' roles, a blank for none; turns that are ``gone``
    must be deleted.  The audit has an initial per edit: K keep, R rerole, D delete, I
    insert; of equally cheap ones it is the first in ASCII order.
    """
    n, ends = len(initials), [CUT_OFF * c for c in cut_off]
    most = _first_cost(initials, gone, ends)
    # Column d of row i: turns i, i + 1, ... become the last r = n - i + d turns of a sound conversation.
    low = -(most // DELETE) - 1
    shift = np.arange(low, most // INSERT + 2)
    later = np.where(shift >= 0, INSERT * shift, _FAR)
    choices = [np.full(len(shift), ord("I"), dtype=np.uint8)]
    found: list[tuple[int, int, np.ndarray]] = []  # cost, turn after a kept system turn (or 0), lengths

    def note(cost: np.ndarray, after: int, least: int) -> None:
        left = n - after + shift
        cost = np.where((left >= least) & (left % 2 == 0), cost, _FAR)
        found.append((int(cost.min()), after, left[cost == cost.min()]))

    for i in range(n - 1, -1, -1):
        if initials[i] == "s" and not gone[i]:
            note(later + DELETE * i + ends[i], i + 1, 2)
        left = n - i + shift
        drop = np.append(later[1:], _FAR) + DELETE
        due = np.where(left % 2 == 0, initials[i] == "u", initials[i] == "a")
        pair = np.full(len(shift), _FAR) if gone[i] else later + ends[i] + np.where(due, 0, REROLE)
        cost = np.where(left >= 0, np.minimum(drop, pair), _FAR)
        cost = np.minimum(np.minimum.accumulate(cost - INSERT * shift) + INSERT * shift, _FAR)
        grown = np.append(_FAR, cost[:-1]) + INSERT
        choices.append(np.where(cost == drop, ord("D"), np.where(cost == grown, ord("I"), np.where(due, ord("K"), ord("R")))).astype(np.uint8))
        later = cost
    note(later, 0, 0)
    choices.reverse()

    def audit(after: int, left: int) -> str:
        letters, i = ["D" * (after - 1) + "K"] if after else [], after
        while i < n or left:
            edit = chr(choices[i][left - (n - i) - low])
            letters.append(edit)
            i, left = i + (edit != "I"), left - (edit != "D")
        return "".join(letters)

    best = min(cost for cost, _, _ in found)
    return best, min(audit(after, int(left)) for cost, after, lengths in found if cost == best for left in lengths)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batched(rows: Iterator[tuple], schema: pa.Schema, at_once: int = 5000) -> Iterator[pa.RecordBatch]:
    part = []
    for row in rows:
        part.append(row)
        if len(part) == at_once:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """A plan per conversation from rows (conversation, place, turn, initial, key, blank, cut off) in order."""
    for conversation, rows in groupby(_rows(batches), itemgetter(0)):
        seen, gone, cut_off, roles, turns = set(), [], [], [], set()
        blanks = copies = 0
        for _, _, turn, role, key, blank, cut in rows:
            copy = not blank and key in seen
            seen.add(key)
            turns.add(turn)
            roles.append(role or " ")
            blanks, copies = blanks + blank, copies + copy
            gone.append(blank or copy)
            cut_off.append(cut and not gone[-1])
        turns.discard(None)
        initials = "".join(roles)
        cost, audit = cheapest_edits(initials, gone, cut_off)
        yield (conversation, max(turns) - min(turns) + 1 - len(turns) if turns else 0, blanks, copies, sum(cut_off),
               sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])), cost, audit)


def repair_plans(numbered: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation of ``numbered_turns``.

    Each turn counts with its first fault: ``blank``, ``duplicate`` of an earlier turn (role
    and text), ``truncated`` (doesn't end in ``.``, ``!`` or ``?``).  ``gaps`` are missing
    turn numbers, ``illegal`` neighbours whose roles can't follow each other; ``cost`` and
    ``audit`` are those of ``cheapest_edits``."""
    end = F.expr(f"trim(TRAILING '{_SPACE}' FROM text)")
    facts = numbered.select("conv_id", "place", "turn", F.left("role", F.lit(1)).alias("role"), F.unhex(F.md5(F.concat_ws("\n", "role", "text").cast("binary"))).alias("key"),
                            (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("cut"))
    kind = numbered.select("conv_id").schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", pa.string() if kind == "string" else pa.int64()), *((c.split()[0], pa.string() if "string" in c else pa.int64()) for c in PLAN.split(", "))])
    return (facts.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(lambda b: _batched(_plans(b), schema), f"conv_id {kind}, {PLAN}"))


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows (conversation, new place, old place or null, due role, is kept) of audits."""
    for conversation, audit in _rows(batches):
        old = new = 0
        for edit in audit:
            if edit != "D":
                yield conversation, new, None if edit == "I" else old, edit == "K"
                new += 1
            old += edit != "I"


def repaired_turns(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place``, ``role``, ``text``.

    Inserted turns have an empty text.  Turns are joined to their edits one by one, so a long conversation is spread over many tasks."""
    kind = plans.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", pa.string() if kind == "string" else pa.int64()), ("new", pa.int64()), ("place", pa.int64()), ("kept", pa.bool_())])
    edits = plans.select("conv_id", "audit").mapInArrow(lambda b: _batched(_edits(b), schema), f"conv_id {kind}, new long, place long, kept boolean")
    joined = edits.join(numbered.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left")
    # A sound conversation that begins with a system turn has its user turns at odd places.
    system = joined.where("new = 0 AND kept AND role LIKE 's%'").select("conv_id", F.lit(1).alias("system"))
    due = F.expr("CASE WHEN (new - coalesce(system, 0)) % 2 = 0 THEN 'user' ELSE 'assistant' END")
    return joined.join(system, "conv_id", "left").select(
        "conv_id", F.col("new").alias("place"), F.when(F.col("kept"), F.col("role")).otherwise(due).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conversation, rows in groupby(_rows(batches), itemgetter(0)):
        digest, between = hashlib.sha256(), ""
        for _, _, role, text in rows:
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        yield conversation, digest.hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What ``repair_plans`` finds in each conversation, with ``repaired_sha256``: the SHA-256
    of its repaired ``role:text`` lines.

    ``turns`` has ``conv_id`` (a whole number or text), ``turn``, ``role`` and ``text``; a
    null text is blank, a null role is none of the three; repeated rows are duplicates, other
    columns are not used.  ``conversations`` (``conv_id``) may name more ids: one without
    turns has zeros, an empty audit and the digest of an empty text.
    """
    numbered = stored(numbered_turns(turns), "turns")
    plans = stored(repair_plans(numbered), "plans")
    kind = plans.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", pa.string() if kind == "string" else pa.int64()), ("repaired_sha256", pa.string())])
    digests = (repaired_turns(numbered, plans).repartition("conv_id").sortWithinPartitions("conv_id", "place")
               .mapInArrow(lambda b: _batched(_digests(b), schema), f"conv_id {kind}, repaired_sha256 string"))
    report = plans.join(digests, "conv_id", "left")
    if conversations is not None:
        report = conversations.select("conv_id").distinct().join(report, "conv_id", "left")
    return report.fillna(0).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
