"""Conversation repair against a search over all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from tallystream.llm.turn_repair import repair, summarise

SCHEMA = "conv_id bigint, turn bigint, role string, text string, _copy int, fault string, links int"
SPACE = " \t\n\v\f\r"


def expected(turns):
    """Summary of one conversation, by trying every number of insertions and
    every edit at each turn."""
    turns = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    turns.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in turns:
        fault = "blank" if not text.strip(SPACE) else "duplicate" if (role, text) in seen else None
        faults.append(fault or ("truncated" if text.rstrip(SPACE)[-1] not in ".!?" else None))
        seen.add((role, text))
    ways = {("", 0, "", ())}  # role initials, cost, audit, repaired turns
    whole = re.compile(r"(s?(ua)+)?")
    begins = re.compile(r"s?(ua)*u?")

    def inserted(ways):
        for _ in range(2):
            ways = ways | {(i + r[0], c + 3, a + "I", t + (f"{r}:",)) for i, c, a, t in ways for r in ("user", "assistant") if begins.fullmatch(i + r[0])}
        return ways

    for (_, role, text), fault in zip(turns, faults):
        more = set()
        for initials, cost, audit, out in inserted(ways):
            more.add((initials, cost + 4, audit + "D", out))
            if fault not in ("blank", "duplicate"):
                for to, edit, price in ((role, "K", 0), ("user", "R", 3), ("assistant", "R", 3)):
                    if to and begins.fullmatch(initials + to[0]):
                        more.add((initials + to[0], cost + price + 3 * (fault == "truncated"), audit + edit, out + (f"{to}:{text}",)))
        least = min(c for _, c, _, _ in more)
        ways = {w for w in more if w[1] <= least + 9}  # two insertions and a deletion lead from any way to any other
    _, cost, audit, out = min((w for w in inserted(ways) if whole.fullmatch(w[0])), key=lambda w: (w[1], w[2]))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_equals_a_search_over_all_edits(spark):
    rng = random.Random(4)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None, "User"]
    texts = ["Yes.", "No!", "Why?", "and then", "", " \t\n", None, "Ça va ? ", "🙂"]
    talks = {
        k: [(rng.choice([None, *range(6)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 7))] for k in range(120)
    }
    rows = [(k, *turn, 1, "x", 2) for k, talk in talks.items() for turn in talk]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")  # conversations span batches
    try:
        found = {r.conv_id: tuple(r)[1:] for r in summarise(repair(spark.createDataFrame(rows, SCHEMA).repartition(3))).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for k, talk in talks.items():
        assert found[k] == expected(talk), talk


def test_edits_are_given_with_their_texts(spark):
    rows = [(1, 0, "user", "How?", 0, "", 0), (1, 2, "user", "Like so.", 0, "", 0), (1, 3, "user", "Like so.", 0, "", 0), (1, 4, "user", "And", 0, "", 0)]
    edits = repair(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.place, r.turn, r.edit, r.fault, r.role, r.text, r.cost) for r in edits] == [
        (1, 0, "K", None, "user", "How?", 0),
        (2, 2, "R", None, "assistant", "Like so.", 3),
        (3, 3, "D", "duplicate", None, "Like so.", 4),
        (4, 4, "D", "truncated", None, "And", 4),
    ]


def test_empty_table_and_one_long_conversation(spark):
    assert summarise(repair(spark.createDataFrame([], SCHEMA))).collect() == []
    turns = spark.range(50_000).selectExpr(
        "null as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(repeat('word ', 20), id, '.') as text"
    )
    (row,) = summarise(repair(turns.withColumn("conv_id", turns.conv_id.cast("bigint")))).collect()
    assert (row.conv_id, row.cost, row.audit) == (None, 0, "K" * 50_000)
