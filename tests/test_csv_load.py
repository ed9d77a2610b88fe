"""Typed CSV loads from real files: positional binding, header skip,
failing before anything is appended."""

import pytest
from pyspark.sql import types as T

from landwise.plans.jobs import load_csv_table
from landwise.schemas import NAMES


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_load_skips_header_and_counts_table(spark, tmp_path):
    # Made-up name file for the test.
    _write(tmp_path / "in" / "yob1880.csv", "Name,Gender,Count\nMary,F,7065\nNan,F,5\nJohn,M,9655\n")
    assert load_csv_table(spark, str(tmp_path / "in"), "landwise_csv.t1", NAMES, skip_rows=1) == 3
    assert load_csv_table(spark, str(tmp_path / "in"), "landwise_csv.t1", NAMES, skip_rows=1) == 6
    assert {r["name"] for r in spark.table("landwise_csv.t1").collect()} == {"Mary", "Nan", "John"}


def test_doubled_quotes_are_undone(spark, tmp_path):
    # Made-up name for the test.
    _write(tmp_path / "in" / "a.csv", '"An ""Q"" b",F,7\n')
    assert load_csv_table(spark, str(tmp_path / "in"), "landwise_csv.t5", NAMES) == 1
    assert spark.table("landwise_csv.t5").first()["name"] == 'An "Q" b'


def test_no_skip_by_default_fails_on_header(spark, tmp_path):
    _write(tmp_path / "in" / "yob.csv", "Name,Gender,Count\nMary,F,7065\n")
    spark.sql("CREATE DATABASE IF NOT EXISTS landwise_csv")
    with pytest.raises(Exception):
        load_csv_table(spark, str(tmp_path / "in"), "landwise_csv.t2", NAMES)
    assert spark.table("landwise_csv.t2").count() == 0


def test_null_required_column_fails(spark, tmp_path):
    _write(tmp_path / "in" / "a.csv", "Mary,F,1\n,F,2\n")
    spark.sql("CREATE DATABASE IF NOT EXISTS landwise_csv")
    with pytest.raises(Exception, match="required"):
        load_csv_table(spark, str(tmp_path / "in"), "landwise_csv.t3", NAMES)
    schema = T.StructType([T.StructField("name", T.StringType(), True), *NAMES.fields[1:]])
    assert load_csv_table(spark, str(tmp_path / "in"), "landwise_csv.t4", schema) == 2


def test_export_header_override(spark, tmp_path):
    from landwise.plans.jobs import export_table

    df = spark.createDataFrame([("Ada", "F", 3)], "name string, gender string, count bigint")
    back = export_table(spark, df, str(tmp_path / "out"), header=["Name", "Gender", "Count"])
    assert back.collect() == df.collect()
    first = next((tmp_path / "out").glob("*.csv")).read_text(encoding="utf-8").splitlines()[0]
    assert first == "Name,Gender,Count"
    with pytest.raises(ValueError):
        export_table(spark, df, str(tmp_path / "bad"), header=["Name"])
