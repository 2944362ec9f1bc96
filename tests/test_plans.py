"""Physical plans: models stay in the JVM, filters reach the scans, hot keys reduce map-side."""

from __future__ import annotations

from ticketlake.entrypoints import models
from ticketlake.plans import marts


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


MODEL_RUNS = ["stg_call_logs", "dim_customers", "dim_agents", "fact_complaints_full", "quality_suite_live",
              "complaints_with_dimensions", "latest_complaint_versions", "cross_channel_id_collisions"]


def test_models_have_no_python_nodes(spark, small):
    built = models.Models(spark, small)
    for name in ("dim_customers", "dim_agents", "fact_complaints"):
        text = plan(getattr(built, name))
        assert "Python" not in text and "ArrowEval" not in text, name
    for name in MODEL_RUNS:
        text = plan(getattr(models, name)(spark, small))
        assert "Python" not in text and "ArrowEval" not in text, name


def test_staging_filter_is_pushed_into_the_scan(spark, small):
    text = formatted(models.stg_call_logs(spark, small))
    assert "PushedFilters: [IsNotNull(call_id)]" in text


def test_staging_reads_only_needed_columns(spark, small):
    text = formatted(models.stg_social_media(spark, small))
    scan = text[text.index("Scan parquet"):]
    read_schema = scan[scan.index("ReadSchema:"):].splitlines()[0]
    assert "media_channel" not in read_schema and "source_file" not in read_schema


def test_latest_per_key_aggregates_partially_before_the_shuffle(spark, small):
    text = formatted(models.Models(spark, small).dim_customers)
    assert "partial_max" in text


def test_merge_mark_is_a_scalar_subquery(spark, small):
    fact = models.Models(spark, small).fact_complaints
    text = formatted(marts.merge_fact(fact, fact))
    assert "Subquery" in text and "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
