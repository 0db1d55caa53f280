from pyspark.sql import functions as F

from orderlens import enrich_orders, jobs, stage_customers, stage_orders
from orderlens.plans import analytics
from orderlens.sources.raw import ORDER_TEXT_COLUMNS, read_raw_table
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_needs_no_shuffle_and_no_python(spark):
    raw = read_raw_table(spark, f"{data_dir('sf0.01')}/raw_orders.parquet", ORDER_TEXT_COLUMNS)
    plan = _plan(stage_orders(raw))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_core_models_stay_in_the_jvm_and_push_filters(spark):
    enriched = jobs.enrich_orders(spark, data_dir("sf0.01"))
    plan = enriched._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    # The join key's NULL check reaches both Parquet scans.
    assert plan.count("PushedFilters: [IsNotNull(customer_id)]") == 2
    summary_plan = _plan(jobs.customer_summary(spark, data_dir("sf0.01")))
    assert "Python" not in summary_plan
    # The summary scan reads only the columns it needs.
    assert "ReadSchema: struct<order_id:string,customer_id:string,order_date:string,status:string," \
           "amount_usd:string>" in summary_plan


def test_summary_revenue_adds_up_to_enriched_revenue(spark):
    d = data_dir("sf0.01")
    layers = {r.layer: r for r in jobs.layer_reconciliation(spark, d).collect()}
    assert layers["int_orders_enriched"].completed_rows == layers["customer_orders"].completed_rows
    assert layers["int_orders_enriched"].revenue == layers["customer_orders"].revenue
    assert layers["raw_orders"].completed_rows is None


def test_running_revenue_ends_at_customer_total(spark):
    d = data_dir("sf0.01")
    running = jobs.running_revenue(spark, d)
    last = running.groupBy("customer_id").agg(F.max_by("cumulative_revenue", "order_date").alias("last"))
    dated = jobs.enrich_orders(spark, d).where("is_completed AND order_date IS NOT NULL") \
        .groupBy("customer_id").agg(F.sum(F.col("order_amount").cast("decimal(18,6)")).cast("double").alias("t"))
    joined = last.join(dated, "customer_id")
    assert joined.where(F.coalesce(F.col("t"), F.lit(0.0)) != F.col("last")).count() == 0


def test_rollup_levels_add_up(spark):
    rollup = jobs.monthly_revenue_rollup(spark, data_dir("sf0.01"))
    totals = {r.level: (r.n, r.rev) for r in rollup.groupBy("level").agg(
        F.sum("completed_orders").alias("n"), F.sum(F.col("revenue").cast("decimal(28,6)")).alias("rev")).collect()}
    assert totals[0] == totals[1] == totals[2]


def test_status_mix_shares_sum_to_one(spark):
    mix = analytics.status_mix_by_month(jobs.stage_orders(spark, data_dir("sf0.01")))
    sums = mix.groupBy("month").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)
