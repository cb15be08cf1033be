"""Physical plan shapes: pruning at the scan, no single-task steps, no Python in the marts."""

import os

from data_folder import data_root
from ordermart import jobs
from ordermart.plans import marts

DATA = os.path.join(data_root(), "sf0.001")


def retention_rows(spark):
    """What is written to the purchase-history mart."""
    staged = jobs.staged_inputs(spark, DATA)
    return marts.customer_retention(staged.orders, staged.customers)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def single_task_steps(plan: str) -> list[str]:
    """Operators fed by a single-partition exchange, other than keyless aggregates
    (which move one partial row per partition)."""
    lines = plan.split("\n")
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line and i > 0 and "HashAggregate(keys=[]" not in lines[i - 1]:
            found.append(lines[i - 1].strip())
    return found


def test_retention_plan_is_parallel_and_jvm_only(spark):
    plan = plan_text(retention_rows(spark))
    assert single_task_steps(plan) == []
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "ReadSchema: struct<order_id:string,customer_id:string,order_status:string,order_purchase_timestamp:string>" in plan


def test_daily_revenue_prunes_columns(spark):
    staged = jobs.staged_inputs(spark, DATA)
    plan = plan_text(marts.daily_revenue(staged.orders, staged.payments))
    assert "ReadSchema: struct<order_id:string,payment_value:decimal(10,2)>" in plan
    assert "ArrowEvalPython" not in plan


def test_sequence_reuses_the_bucket_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(retention_rows(spark))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "ReusedExchange" in plan
