"""The whole pipeline on small rows with one flaw each."""

import random

import corpus_pipeline
from landwise.llm.queries import MIX_SHARE


def test_stages_drop_what_they_should(spark, tmp_path):
    dice = random.Random(2)
    common = ["the", "of", "and", "to", "in", "is"]
    say = lambda n: " ".join(dice.choice(common) if dice.random() < 0.3 else f"word{dice.randrange(5000)}" for _ in range(n))
    passage = say(40)
    good = [(i, say(200), "en", f"s{i % 4}", 1) for i in range(60)]
    flawed = [(100, good[3][1] + " end", "en", "s1", 1), (101, "# " * 200, "en", "s1", 1), (102, None, None, None, None),
              (103, say(60) + " " + passage + " " + say(60), "en", "s2", 1), (104, good[5][1], None, None, None), (None, "short", "en", "s1", 1)]
    docs = spark.createDataFrame([*good, *flawed], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = [r.doc_id for r in docs.collect()]
    clean = {r[0] for r in good}
    assert set(left["quality"]) == clean | {100, 103, 104}
    assert set(left["near_duplicates"]) == clean | {103}
    assert sorted(left["decontamination"]) == sorted(clean)
    assert set(left["mix"]) <= clean and len(left["mix"]) > MIX_SHARE * 0.9 * len(clean)

    tokens = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    assert [r.doc_id for r in tokens] == left["mix"]
    assert all(b.start == a.start + a.n_tokens for a, b in zip(tokens, tokens[1:]))


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_clashing_columns_stay(spark, tmp_path):
    text = " ".join(["the rain of spring"] + [f"word{i} and" for i in range(60)])
    names = ["_quality", "gone", "bad_id", "bad_text", "_code", "_position", "positions", "text_hash", "id", "item_id"]
    docs = spark.createDataFrame([(1, text, "en", "a", 1, *names), (2, text + " end", "en", "a", 1, *names)],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"{n} string" for n in names))
    spark.createDataFrame([(1, "something else entirely")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        assert {tuple(r)[5:] for r in docs.collect()} == {tuple(names)}
    assert {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()} == {1}
