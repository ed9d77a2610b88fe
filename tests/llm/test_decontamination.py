import random
import re

import pytest

from landwise.llm.decontamination import benchmark_hits, drop_contaminated
from tests.llm.oracle import fold


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text or ""))


def brute_force(text, items, size=13):
    ws, hit, found = words(text), set(), set()
    for item, passage in items:
        iw = words(passage)
        n = min(size, len(iw))
        windows = {tuple(iw[i:i + n]) for i in range(len(iw) - n + 1)} if n else set()
        for i in range(len(ws) - n + 1):
            if tuple(ws[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add("" if item is None else str(item))
    return len(ws), len(hit), sorted(found)


@pytest.fixture(scope="module")
def rows():
    dice = random.Random(8)
    vocabulary = ["the", "of", *(f"w{i}" for i in range(60)), "Ümlaut", "x"]
    say = lambda n: dice.choice([" ", ", ", "-"]).join(dice.choices(vocabulary, k=n))
    items = [(i, say(n)) for i, n in enumerate([40, 13, 14, 25, 60, 12, 5, 4, 30])]
    items += [(20, None), (21, ""), (22, "..."), (23, "rare1 rare2"), (24, "lonely"), (None, "no id but words " * 4),
              (25, "the " * 40), (0, items[0][1]), (26, items[1][1])]
    docs = [(100, None), (101, ""), (102, "lonely"), (103, "Rare1... RARE2!"), (104, "the " * 100), (105, "the " * 12)]
    for i in range(120):
        parts = [say(dice.choice([1, 20, 300]))]
        for _ in range(dice.choice([0, 1, 3])):
            ws = words(dice.choice(items)[1])
            a = dice.randrange(max(1, len(ws)))
            parts += [" ".join(ws[a:a + dice.choice([5, 12, 13, 20])]).upper(), say(dice.choice([0, 3]))]
        docs.append((i, " ".join(parts)))
    return docs, items


@pytest.mark.parametrize("block", [1 << 18, 40])
def test_equals_brute_force(spark, rows, block):
    docs, items = rows
    d = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id bigint, text string, item_id int")
    b = spark.createDataFrame(items, "item_id bigint, text string")
    got = [(r.doc_id, (r.n_words, r.n_hit, r["items"])) for r in benchmark_hits(d, b, block_windows=block).collect()]
    assert sorted(got) == sorted((i, brute_force(t, items)) for i, t in docs)


def test_filter_and_empty_tables(spark, rows):
    docs, items = rows
    d = spark.createDataFrame([*docs, (None, "lonely"), docs[6], docs[6]], "doc_id bigint, text string")
    b = spark.createDataFrame(items, "item_id bigint, text string")

    def clean(text):
        n, hit, _ = brute_force(text, items)
        return not hit or 20 * hit < n

    left = drop_contaminated(d, b).collect()
    assert sorted(map(str, left)) == sorted(str(r) for r in d.collect() if clean(r.text))
    assert drop_contaminated(d.limit(0), b).collect() == []
    assert drop_contaminated(d, b.limit(0)).count() == d.count()


def test_many_equal_items_share_their_windows(spark):
    # Found in every word of the document; each item still shows in its list.
    d = spark.createDataFrame([(1, "true " * 500), (2, "False")], "doc_id bigint, text string")
    b = spark.createDataFrame([(i, "True.") for i in range(3000)], "item_id bigint, text string")
    got = {r.doc_id: (r.n_hit, r["items"]) for r in benchmark_hits(d, b).collect()}
    assert got == {1: (500, sorted(map(str, range(3000)))), 2: (0, [])}
