"""Jobs over the small data folders, checked against independent SQL and against each other."""

import pytest
from pyspark.sql import functions as F

from kursbook.plans import income, ledger, load, procedures, rates, relations, streams

from tests.helpers import rows_of

JOBS = {
    "procedure_durations": procedures.procedure_durations,
    "failed_procedure_calls": procedures.failed_procedure_calls,
    "procedure_call_tree": procedures.procedure_call_tree,
    "ledger_quality_summary": ledger.ledger_quality_summary,
    "taxpayer_activity_summary": ledger.taxpayer_activity_summary,
    "orphan_references": relations.orphan_references,
    "duplicate_ledger_entries": ledger.duplicate_ledger_entries,
    "split_target_lists": relations.split_target_lists,
    "split_target_ids": relations.split_target_ids,
    "taxpayer_key_violations": relations.taxpayer_key_violations,
    "duplicate_taxpayers": relations.duplicate_taxpayers,
    "format_amounts": ledger.format_amounts,
    "referral_chains": procedures.referral_chains,
    "parse_rate_quotes": rates.parse_rate_quotes,
    "quote_intervals": rates.quote_intervals,
    "refresh_daily_rates": rates.refresh_daily_rates,
    "rate_monthly_summary": rates.rate_monthly_summary,
    "rate_daily_changes": rates.rate_daily_changes,
    "quote_conflicts": rates.quote_conflicts,
    "daily_rates_extend_last": rates.daily_rates_extend_last,
    "stage_income_snapshot": ledger.stage_income_snapshot,
    "merge_income_history": ledger.merge_income_history,
    "history_as_of_batch": ledger.history_as_of_batch,
    "income_change_log": ledger.income_change_log,
    "late_receipts": ledger.late_receipts,
    "dropped_receipts": ledger.dropped_receipts,
    "build_income_facts": income.build_income_facts,
    "quarterly_income": income.quarterly_income,
    "quarterly_income_by_sale_day": income.quarterly_income_by_sale_day,
    "quarterly_income_restatements": income.quarterly_income_restatements,
    "rate_nominal_normalised": rates.rate_nominal_normalised,
    "stream_upload_completeness": streams.stream_upload_completeness,
    "yearly_income": income.yearly_income,
    "monthly_income_totals": income.monthly_income_totals,
    "fx_gain_details": income.fx_gain_details,
    "ledger_rate_deviation": income.ledger_rate_deviation,
    "top_taxpayers_by_income": income.top_taxpayers_by_income,
    "account_income_totals": income.account_income_totals,
    "rate_document_errors": rates.rate_document_errors,
    "missing_rate_days": rates.missing_rate_days,
    "rate_gap_islands": rates.rate_gap_islands,
    "fetch_month_periods": rates.fetch_month_periods,
    "rate_request_windows": rates.rate_request_windows,
    "days_in_periods": rates.days_in_periods,
    "register_batch": load.register_batch,
    "cascade_delete": relations.cascade_delete,
    "bulk_delete": relations.bulk_delete,
    "resolve_merge_chains": relations.resolve_merge_chains,
    "repoint_references": relations.repoint_references,
    "merge_entities": relations.merge_entities,
    "income_reload_check": load.income_reload_check,
}


def test_history_written_per_batch_equals_one_pass_history(spark, odd_dir):
    a = ledger.merge_income_history(spark, odd_dir)
    b = ledger.history(spark, odd_dir)
    assert rows_of(a) == rows_of(b)
    open_rows = a.filter(F.col("end_batch_id").isNull())
    assert open_rows.groupBy("natural_key").count().filter("count > 1").count() == 0


def test_full_load_equals_quarterly_income_and_reload_is_a_no_op(spark, sf_small):
    assert rows_of(load.full_income_load(spark, sf_small)) == rows_of(income.quarterly_income(spark, sf_small))
    assert load.income_reload_check(spark, sf_small).count() == 0


def test_open_versions_after_a_batch_equal_its_snapshot(spark, sf_small):
    asof = ledger.history_as_of_batch(spark, sf_small, batch=3).select("natural_key")
    staged = ledger.stage_income_snapshot(spark, sf_small, batch=3).select("natural_key")
    assert rows_of(asof) == rows_of(staged)


def test_results_ignore_partitioning(spark, sf_small):
    before = rows_of(income.quarterly_income(spark, sf_small))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert rows_of(income.quarterly_income(spark, sf_small)) == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_income_plan_stays_in_the_jvm_and_broadcasts_rates(spark, sf_small):
    plan = income.quarterly_income(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "NestedLoop" not in plan
