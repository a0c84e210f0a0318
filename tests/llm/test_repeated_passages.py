from __future__ import annotations

import random
import resource

import numpy as np
import pyarrow as pa
from odd_rows import ODD_TEXTS, documents, prose
from tallystream.llm import near_dedup, repeated_passages
from tallystream.llm.repeated_passages import remove_repeats


def _expected(texts, length):
    seen, out = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            s = data[p : p + length]
            if s in seen:
                gone[p : p + length] = b"\1" * length
            seen.add(s)
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out[i] = len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)
    return out


def test_removed_bytes_match_a_search_for_every_string(spark):
    rng = random.Random(6)
    shared = [prose(rng, n) for n in (12, 25, 60)]
    texts = list(ODD_TEXTS)
    for _ in range(60):
        parts = [prose(rng, rng.randint(1, 40)), rng.choice(shared), prose(rng, rng.randint(1, 40)), rng.choice(shared)[: rng.randint(50, 200)]]
        texts.append("".join(rng.sample(parts, rng.randint(1, 4))))
    texts += [texts[-1], texts[-2], texts[-2] + "x", "ab" * 70, "The " * 300, "abcdefg" * 15, "abcdefg" * 14 + "ab", "漢字" * 40]
    texts += [("lorem %d " % (i % 3)) * 12 for i in range(9)]
    docs = documents(spark, texts).repartition(5)
    for _ in range(2):
        rows = {r[0]: tuple(r[1:4]) + (bytes(r[4]),) for r in remove_repeats(docs).collect()}
        assert rows == _expected(texts, 100)
        docs = docs.repartition(1)


def test_long_texts_are_read_in_blocks(spark):
    rng = random.Random(7)
    base = prose(rng, 200_000)  # several blocks
    texts = [base, prose(rng, 50) + base[1_500_000:1_500_400] + prose(rng, 50), "x" * 3_000_000, base[-300:]]
    rows = {r.doc_id: r for r in remove_repeats(documents(spark, texts)).collect()}
    shared = len(base[1_500_000:1_500_400].encode())
    assert rows[0].n_removed == 0 and 0 <= rows[1].n_removed - shared < 3  # a neighbouring letter may agree by chance
    assert (rows[2].n_removed, rows[2].n_spans, bytes(rows[2].kept)) == (2_999_999, 1, b"x")
    assert bytes(rows[3].kept) == b""


def test_memory_of_a_very_long_text():
    """64 MB of made-up words, as a worker reads them."""
    words = [w.encode() for w in prose(random.Random(9), 20_000).split()]
    text = b" ".join(random.Random(1).choices(words, k=(64 << 20) // (sum(map(len, words)) // len(words) + 1)))
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([text], pa.binary())], ["doc_id", "text"])
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    starts = sum(rows.column("size").to_numpy().sum() for rows in repeated_passages._find_runs(100, 28, part=False)[0](iter([batch])))
    assert starts == len(text) - 99
    data = np.frombuffer(text, "u1")
    (found,) = near_dedup._shingle_sets(data, np.array([0, len(data)]))
    assert len(found) > 1_000_000
    assert (resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) / 1024 < 500


def test_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
