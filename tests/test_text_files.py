"""Raw text files read as numbered lines, including files split across tasks."""

from landwise.sources.lines import data_lines, read_text_lines


def _write(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(b"".join(x.encode("utf-8") + b"\n" for x in lines))


def test_line_numbers_exact_across_splits(spark, tmp_path):
    big = [f"row{i},{'x' * (i % 50)}" for i in range(20000)]
    big[5] = ""
    big[7] = "header,like"
    _write(tmp_path / "a" / "big.csv", ["header,like"] + big)
    _write(tmp_path / "b" / "small.csv", ["h", "é,ü", "", "h"])
    (tmp_path / "b" / "empty.csv").write_bytes(b"")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_text_lines(spark, str(tmp_path))
        assert got.rdd.getNumPartitions() > 3
        rows = {(r.file_name, r.line_no): r.value for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {("a/big.csv", i + 1): v for i, v in enumerate(["header,like"] + big)}
    want.update({("b/small.csv", i + 1): v for i, v in enumerate(["h", "é,ü", "", "h"])})
    assert rows == want


def test_data_lines_drop_only_line_one(spark):
    lines = spark.createDataFrame([("f", 1, "h"), ("f", 2, "h"), ("f", 3, ""), ("g", 1, "h")],
                                  "file_name string, line_no bigint, value string")
    got = sorted(map(tuple, data_lines(lines).collect()))
    assert got == [("f", 2, "h"), ("f", 3, "")]


def test_lines_split_on_lf_only(spark, tmp_path):
    (tmp_path / "d").mkdir()
    (tmp_path / "d" / "f.csv").write_bytes("﻿h\r\na\rb\n\n c \n".encode("utf-8"))
    got = sorted((r.line_no, r.value) for r in read_text_lines(spark, str(tmp_path / "d")).collect())
    # A byte-order mark at the start of a file is not part of line 1.
    assert got == [(1, "h\r"), (2, "a\rb"), (3, ""), (4, " c ")]
