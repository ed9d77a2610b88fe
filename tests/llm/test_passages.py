import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from landwise.llm.fm_index import FmIndex
from landwise.llm.passages import drop_repeated_passages
from tests.llm.oracle import words


@pytest.mark.parametrize(("n", "size"), [(1, 1), (5, 2), (300, 3), (5000, 900)])
def test_index_finds_all_places(n, size):
    text = np.random.default_rng(n).integers(0, size, n)
    index = FmIndex(text, size)
    for length in (1, 2, 5):
        patterns = np.lib.stride_tricks.sliding_window_view(text, length) if n >= length else np.zeros((0, length), int)
        patterns = np.concatenate([patterns[:200], np.random.default_rng(0).integers(0, size, (50, length))])
        for p, a, b in zip(patterns, *index.search(patterns), strict=True):
            wanted = [i for i in range(n - length + 1) if (text[i:i + length] == p).all()]
            assert sorted(index.positions[a:b].tolist()) == wanted


def brute_force(rows, size=13):
    first = {}
    for i, text in rows:
        ws = words(text)
        for k in range(len(ws) - size + 1):
            w = tuple(ws[k:k + size])
            first[w] = min(i, first.get(w, i))
    out = {}
    for i, text in rows:
        ws = words(text)
        gone = {k + j for k in range(len(ws) - size + 1) if first[tuple(ws[k:k + size])] < i for j in range(size)}
        out[i] = (len(ws), len(gone), " ".join(w for k, w in enumerate(ws) if k not in gone))
    return out


@pytest.mark.parametrize(("common", "shard"), [(10_000, 1 << 20), (5, 500)])
def test_equals_brute_force(spark, common, shard):
    dice = random.Random(7)
    say = lambda n: dice.choice([" ", "\n", "\t "]).join(f"w{dice.randrange(3000)}" for _ in range(n))
    passages = [say(n) for n in (12, 13, 14, 60, 200)] + ["x " * 30, "é ü " * 9]
    rows = [(-3, None), (5000, ""), (5001, "x " * 20), (5002, "x " * 13), (5003, " one ")]
    for i in range(300):
        rows.append((i, " ".join(y for _ in range(dice.choice([0, 1, 3])) for y in (say(dice.choice([1, 9, 150])), dice.choice(passages)))))
    rows += [(6000 + i, rows[10 + i][1]) for i in range(20)]
    dice.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, start string")
    got = drop_repeated_passages(docs, common_documents=common, shard_words=shard).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in rows)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == brute_force(rows)


def test_odd_rows(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(2, text), (2, text), (None, text), (2, "a " + text), (9, text)], "doc_id bigint, text string")
    got = sorted((str(r.doc_id), r.n_words, r.n_removed) for r in drop_repeated_passages(docs).collect())
    assert got == [("2", 20, 0), ("2", 20, 0), ("2", 21, 0), ("9", 20, 20), ("None", 20, 0)]
    assert drop_repeated_passages(docs.where(F.lit(False))).collect() == []
