"""Repair of conversations whose turns do not alternate as they should.

A conversation is an optional system turn, then exchanges: a user turn and its
answer. A turn may be kept, given another role or deleted, and missing turns may
be inserted, each at a cost. The repair is a generalised LR parse over this
grammar. All ways to parse a conversation share one graph-structured stack. Ways
that reach the same stack top are merged into the one with the smallest cost and,
of equal costs, the smallest audit (the edits' initials in order), so that a turn
adds four links to the graph at most.

The graph is built from the last turn to the first. Each row carries its own
links, so a second pass in reading order follows the cheapest way and writes the
repaired turns. Both passes read sorted rows as a stream and hold one batch of
them, however long a conversation is. A conversation stays in one partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Stack tops: nothing read yet, a system turn, an open exchange, a whole exchange.
START, SYSTEM, OPEN, WHOLE = range(4)
SHIFT = {(START, "s"): SYSTEM, (START, "u"): OPEN, (SYSTEM, "u"): OPEN, (OPEN, "a"): WHOLE, (WHOLE, "u"): OPEN}
WANTED = ("user", "user", "assistant", "user")  # by stack top
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# What can be done at one turn: insertions before it, then its own edit.
EDITS = ("D", "K", "R", "IK", "IR", "IIK", "IIR")
CLOSING = (0, 2, 1, 0)  # insertions that complete the last exchange, by stack top

NOT_BLANK = r"[^\x20\x09-\x0D]"
UNFINISHED = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z"


def _after(top: int, inserted: int) -> int:
    for _ in range(inserted):
        top = SHIFT[top, WANTED[top][0]]
    return top


@lru_cache(maxsize=None)
def _merge(initial: str, fault: str | None, rest: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """Links of one turn and the costs from it on, both by stack top.

    ``rest`` has the costs from the next turn on. Only differences between
    costs matter, so they are kept relative to the smallest and few distinct
    calls exist. No edit is the beginning of another one, so comparing the
    edits compares the whole audits.
    """
    links, costs = 0, []
    for top in range(4):
        ways = [(DELETE + rest[top], "D")]
        if fault not in ("blank", "duplicate"):
            for inserted in range(3):
                at = _after(top, inserted)
                cost = INSERT * inserted + TRUNCATED * (fault == "truncated")
                if (at, initial) in SHIFT:
                    ways.append((cost + rest[SHIFT[at, initial]], "I" * inserted + "K"))
                ways.append((cost + REROLE + rest[_after(at, 1)], "I" * inserted + "R"))
        cost, edit = min(ways)
        links |= EDITS.index(edit) << 3 * top
        costs.append(cost)
    return links, tuple(c - min(costs) for c in costs)


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the links to rows that come from the last turn to the first."""
    current, rest = object(), ()
    for batch in batches:
        links = []
        for conv, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "fault"))):
            if conv != current:
                current, rest = conv, tuple(INSERT * n for n in CLOSING)
            found, rest = _merge(role[:1] if role[:1] in ("s", "u", "a") else "", fault, rest)
            links.append(found)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(links, pa.int32())], [*batch.schema.names, "links"])


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of the cheapest way, from rows in reading order."""
    current, top, place = object(), START, 0
    rows: list[tuple] = []  # conversation, place, edit, role, cost, row of the batch

    def insert(count: int) -> None:
        nonlocal top, place
        for _ in range(count):
            place += 1
            rows.append((current, place, "I", WANTED[top], INSERT, None))
            top = _after(top, 1)

    def written(batch: pa.RecordBatch) -> pa.RecordBatch:
        convs, places, edits, roles, costs, sources = zip(*rows) if rows else [()] * 6
        rows.clear()
        old = batch.select(["turn", "fault", "role", "text"]).take(pa.array(sources, pa.int64()))
        texts = old.column("text").fill_null("")
        return pa.RecordBatch.from_arrays(
            [
                pa.array(convs, batch.schema.field("conv_id").type),
                pa.array(places, pa.int64()),
                old.column("turn"),
                pa.array(edits, pa.string()),
                old.column("fault"),
                old.column("role"),
                pa.array(roles, pa.string()),
                texts,
                pa.array(costs, pa.int64()),
            ],
            ["conv_id", "place", "turn", "edit", "fault", "old_role", "role", "text", "cost"],
        )

    last = None
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "role", "fault", "links"))
        for source, (conv, role, fault, links) in enumerate(zip(*columns)):
            if conv != current:
                insert(CLOSING[top])
                current, top, place = conv, START, 0
            edit = EDITS[links >> 3 * top & 7]
            insert(len(edit) - 1)
            place += 1
            if edit == "D":
                rows.append((conv, place, "D", None, DELETE, source))
                continue
            cost = TRUNCATED * (fault == "truncated")
            if edit[-1] == "K":
                top = SHIFT[top, role[0]]
            else:
                role, cost, top = WANTED[top], cost + REROLE, _after(top, 1)
            rows.append((conv, place, edit[-1], role, cost, source))
        yield written(batch)
        last = batch.slice(0, 0)
    if last is not None:
        insert(CLOSING[top])
        yield written(last)


def find_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault``, partitioned by conversation.

    ``fault`` is ``blank`` (no text), ``duplicate`` (role and text stand earlier
    in the conversation), ``truncated`` (the text does not end with ``.``, ``!``
    or ``?``) or null. Null roles and texts count as one space.
    """
    order = [F.asc_nulls_first("turn")]
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(*order)) > 1
    fault = F.when(~F.col("text").rlike(NOT_BLANK), "blank").when(seen, "duplicate").when(F.col("text").rlike(UNFINISHED), "truncated")
    return rows.repartition("conv_id").withColumn("fault", fault)


def repair(turns: DataFrame) -> DataFrame:
    """All edits that make the conversations ``conv_id, turn, role, text`` whole:
    ``conv_id, place, turn, edit, fault, old_role, role, text, cost``.

    One row per turn, deleted ones too, and one per inserted turn, whose ``turn``
    and ``old_role`` are null and whose text is empty. ``edit`` is K (kept), R
    (other role), D (deleted; ``role`` is null) or I (inserted). Read by
    ``place``, the rows that are not deleted form the repaired conversation. The
    rows of a conversation stand together and in order.

    Turns are read by number, those without one first, and by role and text where
    numbers repeat. Only the initial of a role counts: s, u or a. A turn with any
    other role, an empty one included, cannot be kept as it is. Rows without a
    ``conv_id`` form one conversation. Other columns are ignored.
    """
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text"), F.asc_nulls_last("_copy")]
    reverse = [F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc_nulls_first("_copy")]
    # Equal rows differ in their fault alone: the first one is no duplicate.
    rows = find_faults(turns).withColumn("_copy", (F.col("fault") == "duplicate").cast("int"))
    rows = rows.withColumn("_copy", F.coalesce("_copy", F.lit(0)))
    conv = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    linked = rows.sortWithinPartitions("conv_id", *reverse).mapInArrow(_link, f"{conv}, turn bigint, role string, text string, fault string, _copy int, links int")
    edits = f"{conv}, place bigint, turn bigint, edit string, fault string, old_role string, role string, text string, cost bigint"
    return linked.sortWithinPartitions("conv_id", *order).mapInArrow(_follow, edits)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    done: list[tuple] = []
    current, begun, kind = object(), False, None

    def close() -> None:
        if begun:
            gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
            done.append((current, gaps, *faults.values(), illegal, cost, audit.decode(), digest.hexdigest()))

    def written() -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * len(names)
        done.clear()
        types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv, turn, edit, fault, old, role, text, paid in zip(
            *(batch.column(c).to_pylist() for c in ("conv_id", "turn", "edit", "fault", "old_role", "role", "text", "cost"))
        ):
            if not begun or conv != current:
                close()
                current, begun, turns, before = conv, True, None, None
                faults, illegal, cost = dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0
                audit, digest, empty = bytearray(), hashlib.sha256(), True
            audit += edit.encode()
            cost += paid
            if edit != "I":
                if fault:
                    faults[fault] += 1
                illegal += before is not None and before + old[:1] not in ("su", "ua", "au")
                before = old[:1]
                if turn is not None:
                    turns = (turns[0], turn, turns[2] + (turn != turns[1])) if turns else (turn, turn, 1)
            if edit != "D":
                digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                empty = False
        yield written()
    close()
    if kind is not None:
        yield written()


def summarise(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair`'s result, read as it comes:
    ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256``.

    ``gaps`` counts missing turn numbers and ``illegal`` the neighbouring turns
    whose roles cannot follow each other, both before the repair. The digest is
    that of the repaired turns, ``role:text`` each, joined by line breaks.
    """
    conv = f"conv_id {edits.schema['conv_id'].dataType.simpleString()}"
    counts = ", ".join(f"{c} bigint" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return edits.mapInArrow(_summaries, f"{conv}, {counts}, audit string, repaired_sha256 string")
