"""Jobs that analyze the assistant's production traces."""

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.operators.assistant import span_trees, traces
from fleetmeter.sources.tables import read_table


def trace_audit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one audit record per trace: user, route, source, duration, SQL, model and tables."""
    return traces.build_audit_records(read_table(spark, data_dir, "agent_spans"))


def span_tree_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each span's root, depth and path; these are null for orphaned spans."""
    return span_trees.resolve_span_paths(read_table(spark, data_dir, "agent_spans"))


def agent_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs, errors, users and response time by day and answer source."""
    return traces.build_daily_report(read_table(spark, data_dir, "agent_spans"))


def trace_sample(
    spark: SparkSession, data_dir: str, rate: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample whole traces deterministically, so that expensive scoring can run on a subset."""
    spans = traces.sample_traces(read_table(spark, data_dir, "agent_spans"), rate, seed)
    return spans.select("span_id", "trace_id", "span_name", "span_type").distinct()
