"""Streaming jobs for cost uploads and reply chunks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fleetmeter.operators.costs import ledger, pricing, replies
from fleetmeter.plans.costs.uploads import upload_ledger
from fleetmeter.sources.ledger_csv import parse_ledger_lines, stream_ledger_files
from fleetmeter.sources.schemas import TABLES
from fleetmeter.sources.stored import StoredTable, overwrite_table
from fleetmeter.sources.tables import read_table, stream_table
from fleetmeter.sources.workspace import resolve_work_dir
from fleetmeter.streaming.runner import StreamRunner
from fleetmeter.streaming.running import IncrementalAggregateTable

_SPEND_COLUMNS = {
    "date": "date",
    "provider": "string",
    "requests": "bigint",
    "cost_usd": "decimal(38,6)",
}
_METER_COLUMNS = {"call_id": "bigint", **replies.USAGE_STATE_COLUMNS, "batch": "bigint"}
_PRICE_LIST_COLUMNS = TABLES["providers"] | {"batch": "bigint"}


def cost_upload_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    upload_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally aggregate daily spend per provider as cost files arrive in ``upload_dir``.

    If ``upload_dir`` is omitted, the raw ledger table is first uploaded to the work directory.
    Invalid lines are written to ``rejected_lines`` with the rejection reason.
    """
    job_dir = resolve_work_dir(spark, work_dir)
    uploads_df = stream_ledger_files(
        spark, upload_dir or upload_ledger(spark, data_dir, job_dir)
    )
    totals_table = IncrementalAggregateTable(
        StoredTable(spark, job_dir, "spend_totals", _SPEND_COLUMNS),
        ledger.add_daily_spend,
    )
    spend_table = StoredTable(
        spark, job_dir, "daily_spend", _SPEND_COLUMNS | {"cost_usd": "double"}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = parse_ledger_lines(batch_df)
        overwrite_table(
            ledger.rejected(lines_df), f"{job_dir}/rejected_lines", f"batch={batch_id}"
        )
        totals_table.add(
            ledger.to_daily_spend(ledger.parse_valid_lines(lines_df)), batch_id
        )
        spend_table.replace(totals_table.read())

    with StreamRunner(job_dir, every) as runner:
        runner.each_batch(spend_table.name, uploads_df, process_batch)
    return spend_table.read()


def reply_metering_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each call's model, tokens and cost as its chunks arrive, in any order.

    Each call is priced using the price list in effect when its latest chunk arrives.
    """
    job_dir = resolve_work_dir(spark, work_dir)
    usage_table = IncrementalAggregateTable(
        StoredTable(spark, job_dir, "metered_calls", _METER_COLUMNS), _latest_meters
    )
    prices_table = IncrementalAggregateTable(
        StoredTable(spark, job_dir, "price_lists", _PRICE_LIST_COLUMNS), lambda df: df
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prices_table.add(
            read_table(spark, data_dir, "providers").withColumn("batch", lit(batch_id)),
            batch_id,
        )
        usage_table.add(
            replies.with_usage_state(batch_df).withColumn("batch", lit(batch_id)),
            batch_id,
        )

    chunks_df = stream_table(spark, data_dir, "reply_chunks").drop("content")
    with StreamRunner(job_dir, every) as runner:
        runner.each_batch(usage_table.table.name, chunks_df, process_batch)
    priced_df = pricing.price_calls(
        replies.finalize_usage(usage_table.read()), prices_table.read(), by=["batch"]
    )
    cost = col("cost_usd").cast("double")
    return priced_df.select("call_id", "model", "provider", "in_tok", "out_tok", cost)


def _latest_meters(meters: DataFrame) -> DataFrame:
    return replies.merge_usage_states(meters, F.max("batch").alias("batch"))
