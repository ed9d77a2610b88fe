import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from landwise.llm import language_id
from landwise.llm.queries import document_languages


def test_forward_backward_equals_enumeration():
    dice = np.random.default_rng(1)
    scores, moves = dice.normal(size=(2, 4, 3)), dice.normal(size=(3, 3))
    real = np.array([[True] * 4, [True, True, True, False]])
    nodes, expected = language_id.forward_backward(scores, real, moves)
    wanted = np.zeros_like(moves)
    for c, n in enumerate((4, 3)):
        weight, total = np.zeros((n, 3)), np.zeros_like(moves)
        for path in itertools.product(range(3), repeat=n):
            p = np.exp(sum(scores[c, t, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            weight[range(n), path] += p
            for a, b in zip(path, path[1:]):
                total[a, b] += p
        assert nodes[c, :n] == pytest.approx(weight / weight.sum(axis=1, keepdims=True))
        wanted += total / weight[0].sum()
    assert expected == pytest.approx(wanted)


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    got = document_languages(spark, sf001).where("held_out").join(docs, "doc_id").collect()
    assert len(got) > 150 and sum(r.lang == r.lang_pred for r in got) >= 0.98 * len(got)


@pytest.fixture(scope="module")
def two_languages():
    # Made-up languages with different syllables.
    dice = random.Random(1)
    speak = lambda syllables, n: " ".join("".join(dice.choices(syllables, k=dice.choice([1, 2, 3]))) for _ in range(n))
    return (lambda n: speak(["ka", "to", "mi", "ru"], n)), (lambda n: speak(["sch", "ent", "ung", "über"], n))


def test_languages_of_short_unspaced_or_repeated_texts(spark, two_languages):
    # Made-up texts: one language without blanks, one in short texts only, one with many copies of a few texts.
    dice = random.Random(2)
    a, b = two_languages
    unspaced = lambda n: "".join(dice.choices("天地玄黄宇宙洪荒日月盈昃", k=n))
    short = lambda: " ".join("".join(dice.choices(["ыл", "жо", "ве"], k=2)) for _ in range(3))
    few = [b(40) for _ in range(3)]
    rows = [(a(100), "a") for _ in range(40)] + [(unspaced(900), "zh") for _ in range(20)] + [(short(), "s") for _ in range(30)]
    rows += [(t, "b") for t in few for _ in range(400)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), documents=20)
    assert model.labels == ["a", "b", "s", "zh"]
    new = [(a(30), "a"), (b(30), "b"), (short(), "s"), (unspaced(700), "zh"), (unspaced(5), "zh"), (f"{unspaced(400)} {a(4)}", "zh")]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(new)], "doc_id int, text string")
    assert [r.language for r in language_id.identify(docs, model).orderBy("doc_id").collect()] == [x for _, x in new]


def test_code_switching_and_odd_rows(spark, two_languages):
    a, b = two_languages
    rows = [(a(100), "a") for _ in range(40)] + [(b(100), "b") for _ in range(40)] + [(None, "a"), (a(50), None), ("x", "a")]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    words, at = model.word_probabilities(pa.array([f"{a(30)} {b(20)}\n{a(25)}", None, b(3)]))
    truth = [0] * 30 + [1] * 20 + [0] * 25 + [1] * 3
    assert at.tolist() == [0, 75, 75, 78]
    assert (words.argmax(axis=1) == truth).mean() > 0.95 and words.sum(axis=1) == pytest.approx(np.ones(78), abs=1e-4)

    odd = [(1, None), (2, ""), (3, "123 ..."), (4, b(4000)), (4, a(1)), (None, a(9))]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in odd], "doc_id bigint, text string, score double")
    got = [(r.doc_id, r.language) for r in language_id.identify(docs, model).collect()]
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "b"), (4, "a"), (None, "a")]
    assert language_id.identify(docs.where(F.lit(False)), model).collect() == []
