"""Jobs that load uploaded cost files into the cost table and refresh the cost dashboard.

The jobs read the CSV files under ``upload_dir``, such as the ledger of a routed run. If that
argument is omitted, they first export the raw ledger table to their own upload directory.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.operators.costs import ledger
from fleetmeter.sources.catalog import CatalogSchema
from fleetmeter.sources.ledger_csv import append_ledger_files, read_ledger_files
from fleetmeter.sources.tables import stream_table
from fleetmeter.sources.workspace import resolve_work_dir
from fleetmeter.streaming.runner import StreamRunner

COST_TABLE = "model_costs"
REJECTED_TABLE = "model_costs_rejected"
TILES_TABLE = "cost_dashboard"


def upload_ledger(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Export each raw ledger file to the job's upload directory, unchanged and exactly once.

    Returns that directory. Any other CSV file placed there is also ingested.
    """
    upload_dir = f"{folder}/uploads"

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        append_ledger_files(lines, upload_dir, f"ledger-{batch_id}")

    with StreamRunner(folder) as runner:
        runner.each_batch(
            "uploads", stream_table(spark, data_dir, "cost_ledger"), write_batch
        )
    return upload_dir


def create_cost_table(lines: DataFrame, target: CatalogSchema) -> DataFrame:
    """Create the cost table from uploaded lines if it does not exist, quarantining invalid ones."""
    if target.find_table(COST_TABLE) is None:
        target.replace_table(REJECTED_TABLE, ledger.rejected(lines))
    return target.create_table_if_absent(COST_TABLE, ledger.parse_valid_lines(lines))


def refresh_cost_dashboard(lines: DataFrame, target: CatalogSchema) -> DataFrame:
    """Overwrite the cost, rejected and tile tables from uploaded lines, and return the tiles."""
    target.replace_table(REJECTED_TABLE, ledger.rejected(lines))
    costs = target.replace_table(COST_TABLE, ledger.parse_valid_lines(lines))
    return target.replace_table(TILES_TABLE, ledger.build_dashboard_tiles(costs))


def cost_csv_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schema: str | None = None,
    upload_dir: str | None = None,
) -> DataFrame:
    """Load the uploaded cost files into the cost table, unless the table already exists."""
    job_dir = resolve_work_dir(spark, work_dir)
    lines = read_ledger_files(
        spark, upload_dir or upload_ledger(spark, data_dir, job_dir)
    )
    return create_cost_table(lines, CatalogSchema.open(spark, job_dir, schema))


def cost_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schema: str | None = None,
    upload_dir: str | None = None,
) -> DataFrame:
    """Rebuild the cost table and the dashboard's five tiles from all uploaded cost files."""
    job_dir = resolve_work_dir(spark, work_dir)
    lines = read_ledger_files(
        spark, upload_dir or upload_ledger(spark, data_dir, job_dir)
    )
    return refresh_cost_dashboard(lines, CatalogSchema.open(spark, job_dir, schema))
