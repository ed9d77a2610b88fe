import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from landwise.llm.curriculum import cycling_weights, in_training_order, plan
from tests.llm.oracle import words

SCHEMA = "doc_id bigint, text string, source string, size string"


def shares(sizes, share=1.5, limit=2.0):
    """Targets by sharing the excess again and again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target = dict.fromkeys(names, 0.0)
    rest, free = share * sum(sizes.values()), set(names)
    while free and rest > 1e-6:
        each = rest / sum(weight[s] for s in free)
        for s in free:
            target[s] += each * weight[s]
        rest = sum(max(0, target[s] - limit * sizes[s]) for s in free)
        for s in list(free):
            if target[s] >= limit * sizes[s]:
                target[s] = limit * sizes[s]
                free.discard(s)
    return target


@pytest.fixture(scope="module")
def rows():
    dice = random.Random(6)
    names = ["b", "a", "Z", "é", None, "c", "tiny"]
    rows = [(i, "w " * dice.choice([1, 5, 60, 400, 2000]), dice.choices(names, [9, 4, 4, 4, 3, 3, 0])[0], "x")
            for i in range(900)]
    return [*rows, (1000, "one two", "tiny", "x"), (1001, None, "nothing", None), (1002, "", "a", "x"), (None, "n " * 50, "a", "x")]


@pytest.mark.parametrize("bucket", [10_000, 30])
def test_targets_and_repeats(spark, rows, bucket):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = plan(docs, cycling_weights(), share=1.5, bucket_documents=bucket).collect()
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len(words(text))
    target, taken = shares(sizes), Counter()
    assert len(got) == len(rows)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source], abs=1e-6)
        assert r.taken == r["size"] * len(r.positions) <= 2 * r["size"]
        assert all(0 <= p <= 1 for p in r.positions)
        taken[r.source] += r.taken
    for s in sizes:
        assert abs(taken[s] - target[s]) <= max(0.02 * target[s], 5), s


def test_reruns_agree_and_schedule_holds(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    runs = [sorted(map(str, plan(docs.repartition(n), cycling_weights(), share=1.5).collect())) for n in (1, 7)]
    assert runs[0] == runs[1]
    # Source "a" comes second by name, so its weight of 2 rises from 1 to 3: a quarter of it and an eighth more by half time.
    mine = [(p, r["size"]) for r in plan(docs, cycling_weights(), share=1.5).where("source = 'a'").collect() for p in r.positions]
    early = sum(n for p, n in mine if p < 0.5) / sum(n for _, n in mine)
    assert early == pytest.approx(0.375, abs=0.02)


def test_training_order(spark, rows):
    docs = spark.createDataFrame([*rows, rows[0]], SCHEMA)
    planned = plan(docs, cycling_weights(), share=1.5).cache()
    mixed = in_training_order(docs, planned)
    assert mixed.columns == docs.columns
    got = Counter(r.doc_id for r in mixed.collect())
    assert got == Counter({r.doc_id: len(r.positions) for r in planned.collect() if r.positions})
    order = sorted((p, r.doc_id or -1) for r in planned.collect() for p in r.positions)
    assert [r.doc_id or -1 for r in mixed.collect()] == [i for _, i in order]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    planned = plan(docs, cycling_weights())
    assert planned.collect() == [] and in_training_order(docs, planned).where(F.lit(True)).collect() == []
