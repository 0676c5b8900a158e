"""Physical plans: built-in expressions only, pruned scans, no all-pairs joins."""

from __future__ import annotations

from ledgerlens.plans import checking, history, jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_has_no_nested_loop_or_cartesian_join(spark, tables):
    for df in (checking.validate_invoices(spark, tables), jobs.check_invoices(
        spark.read.parquet(f"{tables}/invoice_texts.parquet"), spark.read.parquet(f"{tables}/vendor_records.parquet")
    )):
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert "EvalPython" not in plan
        assert "SortAggregate" not in plan


def test_audit_log_aggregates_partially(spark, tables):
    plan = _plan(history.company_failure_rates(spark, tables))
    assert "partial_count" in plan


def test_checks_do_not_depend_on_partitioning(spark, tables):
    texts = spark.read.parquet(f"{tables}/invoice_texts.parquet")
    vendors = spark.read.parquet(f"{tables}/vendor_records.parquet")
    one = jobs.check_invoices(texts.coalesce(1), vendors.coalesce(1), "2024-05-01 08:00:00").collect()
    many = jobs.check_invoices(texts.repartition(7), vendors.repartition(3), "2024-05-01 08:00:00").collect()
    assert sorted(one) == sorted(many)
    assert len(one) == texts.select("doc_path").distinct().count()


def test_ordered_measures_shuffle_the_log_once(spark, tables):
    df = history.consecutive_failure_runs(spark, tables)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
