"""Files with changed columns: matching, empty and quoted fields, refusals."""

import itertools
import uuid

import numpy as np
from pyspark.sql import types as T

from landwise.operators.column_match import best_pairs
from landwise.plans.changed_files import load_changed_files

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("zip", T.StringType()),
                       T.StructField("amount", T.LongType()), T.StructField("note", T.StringType())])


def load(spark, tmp_path, files: dict[str, str]):
    # The files' contents are made up for these tests.
    folder = tmp_path / "in"
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_text(text, encoding="utf-8", newline="")
    table = f"changed_{uuid.uuid4().hex[:8]}"
    report = load_changed_files(spark, str(folder), table, SCHEMA, str(tmp_path / "work"))
    files = {r.file.rsplit("/", 1)[1]: r for r in report.files.collect()}
    return files, sorted(map(tuple, spark.table(table).collect()), key=repr)


def test_pairs_have_the_greatest_total():
    r = np.random.default_rng(0)
    for _ in range(300):
        scores = r.integers(0, 5, r.integers(1, 6, 2)) / 2
        pairs = best_pairs(scores)
        wide = scores if scores.shape[0] <= scores.shape[1] else scores.T
        best = max(sum(wide[i, p] for i, p in enumerate(order))
                   for order in itertools.permutations(range(wide.shape[1]), len(wide)))
        assert len(pairs) == len({i for i, _ in pairs}) == len({j for _, j in pairs}) == len(wide)
        assert sum(scores[i, j] for i, j in pairs) == best


def test_renamed_reordered_missing_and_added_columns(spark, tmp_path):
    files, rows = load(spark, tmp_path, {
        "plain.csv": 'id,zip,amount,note\na,12345,1,"said ""x"", \nthen left"\na,12345,1,\nb,54321,,""\n',
        "renamed here.csv": "\ufeffNOTE,Amount,Postcode,ID\nhello,7,11111,c\n",
        "fewer.csv": "remarks,id,note,zip\nwhatever it was,d,n,\n",
        "header only.csv": "id,zip,amount,note\n",
        "empty.csv": "",
    })
    assert {f: r.status for f, r in files.items()} == dict.fromkeys(
        ["plain.csv", "renamed%20here.csv", "fewer.csv", "header%20only.csv"], "loaded")
    assert files["renamed%20here.csv"].columns == {"NOTE": "note", "Amount": "amount", "Postcode": "zip", "ID": "id"}
    assert files["fewer.csv"].columns == {"id": "id", "note": "note", "zip": "zip"}
    assert rows == sorted([("a", "12345", 1, 'said "x", \nthen left'), ("a", "12345", 1, None), ("b", "54321", None, ""),
                           ("c", "11111", 7, "hello"), ("d", None, None, "n")], key=repr)


def test_files_are_refused_whole_with_a_reason(spark, tmp_path):
    files, rows = load(spark, tmp_path, {
        "good.csv": "id,amount,note\na,1,x\n",
        "unclear.csv": "id,amount,note,postcode\nb,2,y,12345\n",
        "text.csv": "id,amount,note\nc,3,x\nd,many,x\n",
        "short.csv": "id,amount,note\ne,5,x\nf,6\n",
        "twice.csv": "id,Id,note\ng,7,x\n",
        "other.csv": "1,2\n3,4\n",
    })
    assert {f for f, r in files.items() if r.status == "loaded"} == {"good.csv"}
    assert files["unclear.csv"].reason == "column postcode may be zip"
    assert files["text.csv"].reason == "a value doesn't fit amount"
    assert files["short.csv"].reason == "a record has too many or too few fields"
    assert files["twice.csv"].reason == "several columns are named id"
    assert files["other.csv"].reason
    assert rows == [("a", None, 1, "x")]


def test_no_files(spark, tmp_path):
    assert load(spark, tmp_path, {}) == ({}, [])
