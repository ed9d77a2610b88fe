import random

import numpy as np
import pytest

from landwise.llm.fingerprints import containment, containment_of, merge, sketch, with_fingerprints


def hashes(dice, n):
    return np.unique(np.array([dice.getrandbits(64) for _ in range(n)], dtype=np.uint64))


def kept(fingerprint):
    return np.frombuffer(fingerprint[1:], dtype="<u8")


@pytest.mark.parametrize("n", [0, 1, 31, 32, 100, 5000])
def test_every_hash_below_the_fraction_is_kept(n):
    some = hashes(random.Random(n), n)
    found = sketch(some, halvings=4, min_hashes=32)
    assert kept(found).tolist() == [h for h in some.tolist() if h < 2 ** (64 - found[0])]
    assert found[0] == 4 or len([h for h in some.tolist() if h < 2 ** (63 - found[0])]) < 32
    assert len(kept(found)) >= min(n, 32)


def test_merging_gives_the_fingerprint_of_all_documents():
    dice = random.Random(1)
    parts = [hashes(dice, 3000) for _ in range(5)]
    parts.append(np.union1d(parts[0][:500], parts[1][:500]))
    assert merge([sketch(p) for p in parts]) == sketch(np.unique(np.concatenate(parts)))


def test_containment_of_unequal_sets():
    dice = random.Random(2)
    long = hashes(dice, 200_000)
    part = np.union1d(long[dice.sample(range(len(long)), 6000)], hashes(dice, 2000))
    assert containment(sketch(part), sketch(long)) == pytest.approx(0.75, abs=0.08)
    assert containment(sketch(long), sketch(part)) == pytest.approx(0.03, abs=0.01)
    none, few = sketch(long[:0]), sketch(long[:3])
    assert [containment(none, none), containment(none, few), containment(few, none), containment(few, few)] == [1, 0, 0, 1]


def test_texts_with_clashing_columns(spark):
    words = [f"w{i}" for i in range(4000)]
    rows = [(1, " ".join(words)), (2, "\n".join(words).upper()), (3, " ".join(words[2000:])), (4, None), (5, " "), (6, "one"), (None, "two")]
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "doc_id bigint, text string, fingerprint string, id int")
    got = {r.doc_id: r for r in with_fingerprints(docs).collect()}
    assert len(got) == 7 and all(r.id == 7 and r.text == dict(rows)[r.doc_id] for r in got.values())
    assert got[1].fingerprint == got[2].fingerprint and got[4].fingerprint == got[5].fingerprint == b"\0"
    assert containment(got[3].fingerprint, got[1].fingerprint) == 1
    assert containment(got[1].fingerprint, got[3].fingerprint) == pytest.approx(0.5, abs=0.1)
    pairs = spark.createDataFrame([(got[3].fingerprint, got[1].fingerprint), (None, b"\0")], "a binary, b binary")
    assert [r[0] for r in pairs.select(containment_of("a", "b")).collect()] == [1, None]
    assert with_fingerprints(docs.limit(0)).collect() == []
