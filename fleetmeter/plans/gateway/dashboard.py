"""Job that refreshes the usage dashboard."""

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.operators import quality
from fleetmeter.operators.gateway import usage
from fleetmeter.sources.stored import overwrite_table
from fleetmeter.sources.tables import read_table
from fleetmeter.sources.workspace import resolve_work_dir

_QUALITY_RULES = {"readable_request_time": "date IS NOT NULL"}


def usage_dashboard_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Overwrite the usage table and publish the dashboard's four datasets from it.

    Requests are deduplicated; those with an unparseable timestamp go to ``usage_rejected``. The
    datasets are built in a single scan and write, so they are always consistent with each other.
    """
    job_dir = resolve_work_dir(spark, work_dir)
    requests = usage.enrich_requests(read_table(spark, data_dir, "gateway_usage"))
    overwrite_table(
        quality.filter_invalid_rows(requests, _QUALITY_RULES).distinct(),
        job_dir,
        "usage_rejected",
    )
    valid_requests = overwrite_table(
        quality.filter_valid_rows(requests, _QUALITY_RULES).distinct(), job_dir, "usage"
    )
    return overwrite_table(
        usage.build_dashboard_datasets(valid_requests),
        job_dir,
        "usage_dashboard",
        "dataset",
    )
