import random

import pytest
from pyspark.sql import functions as F

from landwise.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id bigint, text string, id string, n_shingles string"


def shingles(text, size):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in low).split(" ") if w]
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def brute_force(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_equals_brute_force(spark, size, percent):
    dice = random.Random(size)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "One\x0b"), (905, "one two"), (906, "a b"),
            (907, "x " * 5000), (908, "X\t" * 4000)]
    for k in range(60):
        words = dice.choices(vocabulary, k=dice.choice([4, 7, 12, 40, 150, 900]))
        for copy in range(dice.choice([1, 2, 3, 9])):
            changed = [dice.choice(vocabulary) if dice.random() < 0.012 * copy else w for w in words]
            rows.append((k * 10 + copy, " ".join(changed)))
    dice.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in near_duplicates(docs, shingle_words=size, percent=percent).collect()}
    assert got == brute_force(rows, size, percent)


def test_equals_brute_force_in_a_family_of_related_texts(spark):
    # Made-up texts with one long part in common: all are just too different, but for some pairs.
    dice = random.Random(11)
    own = lambda n: [f"w{dice.randrange(10 ** 9)}" for _ in range(n)]
    common, rows = own(600), []
    for k in range(380):
        part = own(60)
        rows.append((2 * k, " ".join(common + part)))
        if k % 19 == 0:
            rows.append((2 * k + 1, " ".join(common + part[:16] + own(44))))
    dice.shuffle(rows)
    wanted = brute_force(rows, 3, 85)
    assert sum(not kept for _, _, kept in wanted.values()) == 20
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, shingle_words=3, percent=85).collect()}
    assert got == wanted


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(7, "a b c d e f"), (7, "a b c d e f"), (3, "A b c d e f"), (None, "a b c d e f")],
                                 "doc_id bigint, text string")
    assert near_duplicates(docs.where(F.lit(False))).collect() == []
    got = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert got == sorted([(7, 2, 3, False), (7, 2, 3, False), (3, 2, 3, True), (None, 2, 3, True)], key=str)
