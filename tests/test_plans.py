"""Physical plans: filters reach the scan, top-k avoids a full sort, the
latest-row step limits rows before its shuffle, and no Python runs per row."""

from __future__ import annotations

import pytest

from carepay import jobs
from carepay.functions import key_prefix
from carepay.plans import payments as P
from carepay.schemas import PAYMENTS_SCHEMA


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored_payments(spark, sf0001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("payments"))
    jobs.payments(spark, sf0001).write.mode("overwrite").parquet(path)
    return spark.read.schema(PAYMENTS_SCHEMA).parquet(path)


def test_equality_and_prefix_filters_are_pushed(stored_payments):
    p = plan(P.payer_exact(stored_payments, "Helixor Biologics, Inc.", ["_id", "amount", "payer"]))
    assert "PushedFilters: [IsNotNull(payer), EqualTo(payer,Helixor Biologics, Inc.)]" in p
    p = plan(stored_payments.where(key_prefix("_id", "48213")).select("_id", "amount"))
    assert "StringStartsWith(_id,48213)" in p


def test_projection_reads_only_needed_columns(stored_payments):
    p = plan(P.physician_ids(stored_payments))
    assert "ReadSchema: struct<_id:string,physician_id:string>" in p


def test_threshold_filter_is_pushed(stored_payments):
    assert "GreaterThanOrEqual(amount,10000.0)" in plan(P.find_large_payments(stored_payments))


def test_top_k_is_bounded(stored_payments):
    p = plan(P.top_nature_total(stored_payments))
    assert "TakeOrderedAndProject" in p


def test_latest_row_limits_before_shuffle(spark, sf0001):
    df = jobs.payments(spark, sf0001)
    executed = df._jdf.queryExecution().executedPlan()
    text = executed.toString()
    # Adaptive plans show the initial plan until executed.
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize(
    "name", ["top_drg_by_count", "provider_report", "payer_summary", "top_physicians_per_payer", "charge_rejects"]
)
def test_no_python_in_plans(spark, sf0001, name):
    p = plan(getattr(jobs, name)(spark, sf0001))
    assert "EvalPython" not in p and "PythonUDF" not in p
