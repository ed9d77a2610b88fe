"""Repair of lines whose fields are shifted."""

import random

import numpy as np

from landwise.operators.alignment import align_fields, lay_out, learn_field_words
from landwise.operators.orders import repair_shifted_lines

DISHES, PLACES = ["Rice Bowl", "Hot Soup", "Plain Naan"], ["Elra House", "Nolo Dhaba", "Xayo"]


def order(dice):
    return [f"C{dice.randrange(10 ** 6)}", "01-02-2020", "9:15:00", f"O{dice.randrange(10 ** 6)}", ":".join(dice.sample(DISHES, 2)),
            str(dice.randrange(90, 200)), dice.choice(["Cash", "Card"]), dice.choice(PLACES),
            dice.choice(["Delivered", "Not Delivered", ""]), dice.choice(["4", "", "5"]), dice.choice(["", "Late again", "good value for money"])]


def test_planted_commas_and_missing_ratings(spark):
    dice, rows, wanted = random.Random(5), [], {}
    for n in range(1500):
        fields = order(dice)
        for place in {0: [4], 1: [7], 2: [10], 3: [4, 10]}.get(n % 10, []):
            fields[place] = fields[place].replace(" ", ",")
        if n % 10 == 4 or n % 20 == 1:
            fields[9] = None
        wanted[n] = fields
        rows.append(("f", n, ",".join(x for x in fields if x is not None), 1))
    odd = [("f", 9001, None, 1), ("f", 9002, "", 1), ("f", 9003, "only,three,parts", 1),
           ("f", 9004, ",".join([*order(dice)[:10], *["so late"] * 300]), 1)]
    got = {r.line_no: list(r)[2:] for r in repair_shifted_lines(
        spark.createDataFrame(rows + odd, "file_name string, line_no bigint, value string, fields int")).collect()}
    wrong = [n for n in wanted if got[n] != wanted[n]]
    assert not wrong, [(wanted[n], got[n]) for n in wrong[:3]]
    assert got[9001] == [None] * 11 and got[9002] == ["", *[None] * 10] and got[9003] == ["only", "three", "parts", *[None] * 8]
    assert got[9004][10] == ",".join(["so late"] * 300)


def test_layout_is_the_best_of_all():
    dice = np.random.default_rng(1)
    scores, optional = dice.normal(size=(50, 4, 4)) * 4, np.array([False, True, False, True])

    def layouts(k, at):
        if k == 4:
            yield [], 0.0 if at == 3 else np.log(0.01) if at == 2 else -np.inf
            return
        for step, cost in ((0, np.log(0.01)), (1, 0.0), (2, np.log(0.01) if at + 1 < 4 and optional[at + 1] else -np.inf)):
            if at + step < 4:
                for rest, more in layouts(k + 1, at + step):
                    yield [at + step, *rest], cost + more

    for line, found in zip(scores, lay_out(scores, optional), strict=True):
        best = max(layouts(1, 0), key=lambda o: o[1] + sum(line[k, f] for k, f in enumerate([0, *o[0]])))
        assert found.tolist() == [0, *best[0]]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "value string, a string")
    words = learn_field_words(empty, ["x", "y"])
    assert align_fields(empty, words, keep=["a"]).collect() == []
    assert [tuple(r) for r in align_fields(spark.createDataFrame([("1,2", "k")], empty.schema), words, keep=["a"]).collect()] == [("k", "1", "2")]
