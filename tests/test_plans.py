"""Physical-plan checks: pushdown reaches the scan, and reports stay JVM-side."""

import pytest
from pyspark.sql import functions as F

from landwise.cli import reports
from landwise.plans import jobs
from landwise.sources.tables import service_requests

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cutoff_reaches_the_scan(spark, sf0001):
    df = service_requests(spark, sf0001).where(F.col("created_date") >= F.lit(jobs.LAST_EXTRACT_CUTOFF))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(created_date), GreaterThanOrEqual(created_date," in plan


def test_header_skip_and_pruning_reach_the_scan(spark, sf0001):
    plan = _plan(reports()["accepted_name_rows"](spark, sf0001))
    assert "GreaterThan(line_no,1)" in plan
    plan = _plan(reports()["yearly_birth_totals"](spark, sf0001))
    assert "ReadSchema: struct<name:string,gender:string,count:bigint,year:int>" in plan
    plan = _plan(reports()["requests_by_city"](spark, sf0001))
    assert "ReadSchema: struct<unique_key:string,last_updat_date:timestamp,city:string>" in plan


@pytest.mark.parametrize("name", [n for n in sorted(reports()) if not n.startswith("predict_")
                                  and n not in ("duplicate_request_incidents", "request_location_clusters")])
def test_reports_have_no_python_operators(spark, sf0001, name):
    plan = _plan(reports()[name](spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)
