"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is an optional system turn, then pairs of a user and an assistant turn.
Turns may be kept, given another role, deleted or inserted, each at a cost. The cheapest
repair is found by depth-first branch and bound: an explicit stack of partial repairs,
bounds on what the remaining turns cost at least, the best repair so far, and a table per
node that drops partial repairs no cheaper than an earlier one.

Turns reach a task in order, and it takes them as a stream: while a conversation passes,
only one letter a turn is kept, not its texts.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import WHITE, stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}

# What a repaired conversation may go on with, by what it holds so far.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
WANTED = "uuau"
COMPLETE = (START, ASSISTANT)
NEVER = 1 << 60


def _edits(turn: str, held: int) -> list[tuple[str, int, int]]:
    """The edits of one turn as (initial, cost, what is held then), in order of initials.

    ``turn`` is s, u or a for its role, or o for others, a capital if the turn is truncated; - if it
    must be deleted.
    """
    edits = [("D", DELETE, held)]
    if turn != "-":
        extra = TRUNCATED if turn.isupper() else 0
        if turn.lower() in NEXT[held]:
            edits.append(("K", KEEP + extra, NEXT[held][turn.lower()]))
        edits.append(("R", REROLE + extra, NEXT[held][WANTED[held]]))
    return edits


EDITS = {turn: [_edits(turn, held) for held in range(4)] for turn in "sSuUaAoO-"}


def _least_costs(turns: str) -> array:
    """What the turns from each on cost at least, by what is held before them."""
    least = array("q", bytes(32 * (len(turns) + 1)))
    for at in range(len(turns), -1, -1):
        if at == len(turns):
            costs = [0 if held in COMPLETE else NEVER for held in range(4)]
        else:
            after = least[4 * at + 4 : 4 * at + 8]
            costs = [min(cost + after[then] for _, cost, then in edits) for edits in EDITS[turns[at]]]
        # At most two insertions in a row are of use.
        for _ in range(2):
            costs = [min(costs[held], INSERT + costs[NEXT[held][WANTED[held]]]) for held in range(4)]
        least[4 * at : 4 * at + 4] = array("q", costs)
    return least


def cheapest_repair(turns: str) -> tuple[int, str]:
    """The lowest cost of a repair, and the initials of its edits; of equal ones the first in ASCII order."""
    least = _least_costs(turns)
    # Nothing dearer than the bound of the whole conversation need be looked at.
    best, audit = least[START] + 1, None
    reached: dict[int, int] = {}
    stack: list[tuple[int, int, int, tuple | None]] = [(0, START, 0, None)]
    while stack:
        at, held, cost, path = stack.pop()
        node = 4 * at + held
        # Edits are tried in ASCII order, so of equally cheap repairs the first one found stays.
        if cost + least[node] >= best or reached.get(node, NEVER) <= cost:
            continue
        reached[node] = cost
        if at == len(turns) and held in COMPLETE:
            best, audit = cost, path
            continue
        branches = [("I", at, NEXT[held][WANTED[held]], cost + INSERT)]
        if at < len(turns):
            branches += [(edit, at + 1, then, cost + more) for edit, more, then in EDITS[turns[at]][held]]
        stack += [(to, then, total, (edit, path)) for edit, to, then, total in sorted(branches, reverse=True)]
    edits = []
    while audit:
        edit, audit = audit
        edits.append(edit)
    return best, "".join(reversed(edits))


_short_repair = lru_cache(maxsize=1 << 14)(cheapest_repair)


def _in_order(frame: DataFrame) -> DataFrame:
    """Each conversation as consecutive rows of one task, by place."""
    return frame.repartition("conv_id").sortWithinPartitions("conv_id", "place")


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def solved() -> pa.RecordBatch:
        turns = "".join(letters)
        cost, audit = (_short_repair if len(turns) < 64 else cheapest_repair)(turns)
        return conv, cost, audit

    conv, letters, done = None, [], []
    for batch in batches:
        for owner, letter in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if letters and owner != conv:
                done.append(solved())
                letters = []
            conv = owner
            letters.append(letter)
        yield _table(done, "conv_id bigint, cost bigint, audit string")
        done = []
    yield _table([solved()] if letters else [], "conv_id bigint, cost bigint, audit string")


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"bigint": pa.int64(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


REPAIRED = "conv_id bigint, place bigint, edit string, role string, text string"


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns after their edits; each conversation's first row carries its audit as text."""
    audit, at, held, place = "", 0, START, 0
    for batch in batches:
        rows = []
        for conv, order, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if order == 0:
                audit, at, held, place = text, 0, START, 0
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    role = role if edit == "K" else ROLES[WANTED[held]]
                    held, place = NEXT[held][role[0]], place + 1
                    rows.append((conv, place, edit, role, text))
            while audit[at : at + 1] == "I":
                role, at, place = ROLES[WANTED[held]], at + 1, place + 1
                held = NEXT[held][role[0]]
                rows.append((conv, place, "I", role, ""))
        yield _table(rows, REPAIRED)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest = None, None
    for batch in batches:
        done = []
        for owner, place, _, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if place == 1:
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest = owner, hashlib.sha256()
            digest.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
        yield _table(done, "conv_id bigint, repaired_sha256 string")
    yield _table([(conv, digest.hexdigest())] if digest else [], "conv_id bigint, repaired_sha256 string")


def find_faults(turns: DataFrame) -> DataFrame:
    """Turns with their place in the conversation, first ``fault`` and whether they follow ``out_of_turn``.

    Nulls in ``role`` and ``text`` are read as one space. Rows are ordered by ``turn``, nulls
    first, then by role and text. A row that has no visible character is blank, one whose
    role and text came earlier is duplicate, and one that doesn't end in ``.``, ``!`` or ``?``
    is truncated.
    """
    one = Window.partitionBy("conv_id")
    named = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")),
    )
    placed = named.withColumn("place", F.row_number().over(one.orderBy(F.asc_nulls_first("turn"), "role", "text")).cast("long"))
    placed = placed.withColumn("before", F.lag(F.left("role", F.lit(1))).over(one.orderBy("place")))
    copies = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    visible = F.rtrim("text", F.lit(WHITE))
    fault = (
        F.when(visible == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    follows = F.concat("before", F.left("role", F.lit(1)))
    return placed.withColumn("copy", copies).select(
        "conv_id", "place", "turn", "role", "text", fault.alias("fault"), F.coalesce(~follows.isin("su", "ua", "au"), F.lit(False)).alias("out_of_turn")
    )


def _letter() -> Column:
    """A turn as the search reads it."""
    initial = F.left("role", F.lit(1))
    known, cut = initial.isin("s", "u", "a"), F.coalesce(F.col("fault") == "truncated", F.lit(False))
    letter = F.when(known, F.when(cut, F.upper(initial)).otherwise(initial)).otherwise(F.when(cut, "O").otherwise("o"))
    return F.when(F.col("fault").isin("blank", "duplicate"), "-").otherwise(letter)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation, and the repaired turns.

    The report has the number of missing turn numbers (``gaps``), of rows by fault and of
    neighbours out of turn (``illegal``), and the repair's ``cost`` and ``audit``: the
    initials of its edits in order. Repaired turns have their new ``place`` and the ``edit``
    that left them so; the rows of a conversation lie together in order. Rows without a
    conv_id form one conversation. Other columns are left out. An empty table gives none.
    """
    found = stored(find_faults(turns), "conversation-faults")
    solved = _in_order(found.select("conv_id", "place", _letter().alias("letter"))).select("conv_id", "letter")
    repairs = stored(solved.mapInArrow(_solve, "conv_id bigint, cost bigint, audit string"), "conversation-repairs")
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = found.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.count_if("out_of_turn").alias("illegal"),
    )
    report = counts.join(repairs.withColumnRenamed("conv_id", "_conv"), F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")
    audits = repairs.select("conv_id", F.lit(0).cast("long").alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    steps = _in_order(audits.unionByName(found.select("conv_id", "place", "role", "text")))
    return report, steps.mapInArrow(_apply, REPAIRED)


def structure_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report on every conv_id of ``conversations``, with a digest of the repaired turns.

    ``repaired_sha256`` is that of ``role:text`` of all repaired turns, joined by line ends.
    Conversations without turns have zeros, an empty audit and the digest of an empty text.
    """
    report, repaired = repair_conversations(turns)
    digests = repaired.mapInArrow(_digest, "conv_id bigint, repaired_sha256 string")
    asked = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    result = asked
    for part in (report, digests):
        part = part.withColumnRenamed("conv_id", "_conv")
        result = result.join(part, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return result.select(
        "conv_id",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
