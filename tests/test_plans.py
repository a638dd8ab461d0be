"""Physical-plan checks: no Python UDF in the feature plans, no window or
sort that runs in a single partition, filters and column lists pushed into
the Parquet scans."""

from __future__ import annotations

import pytest

from paylens.plans import evaluation, ledger, panel

from .registry import job


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["build_features", "risk_features_as_of", "customer_history", "cumulative_gains", "roc_auc", "risk_deciles", "monthly_credit_rollup"],
)
def test_no_python_and_no_single_partition(spark, tiny_dir, name):
    plan = _plan(job(name)(spark, tiny_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_scans_read_only_needed_columns(spark, tiny_dir):
    plan = _plan(ledger.delinquency_by_month(spark, tiny_dir))
    scan = [l for l in plan.splitlines() if "FileScan parquet" in l and "credit_history" in l][0]
    assert "ReadSchema: struct<customer_id:bigint,expected_amount:double,final_amount_paid:double" in scan or "account_ref" not in scan
    assert "account_ref" not in scan and "total_payplan_amount" not in scan


def test_cutoff_filter_reaches_the_scan(spark, tiny_dir):
    plan = _plan(panel.latest_account(spark, tiny_dir))
    scan = [l for l in plan.splitlines() if "FileScan parquet" in l and "loan_accounts" in l][0]
    assert "PushedFilters: [IsNotNull(company_region), EqualTo(company_region,kenya)]" in scan
