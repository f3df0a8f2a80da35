"""Reports on the raw cost ledger. Malformed fields are ignored without dropping their lines."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.operators.costs import ledger, pricing
from fleetmeter.sources.schemas import TABLES
from fleetmeter.sources.tables import load_records, read_table


def cost_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total spend and request count."""
    return ledger.total(_read_cost_ledger(spark, data_dir))


def cost_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and tokens by provider, highest spend first."""
    return ledger.spend_by_provider(_read_cost_ledger(spark, data_dir))


def cost_by_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by task and provider, highest spend first."""
    return ledger.spend_by_task(_read_cost_ledger(spark, data_dir))


def cost_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and requests by day."""
    return ledger.spend_by_day(_read_cost_ledger(spark, data_dir))


def cost_by_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by routing strategy (default or cost-first)."""
    return ledger.spend_by_strategy(_read_cost_ledger(spark, data_dir))


def recent_costs(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the latest ``k`` raw ledger lines, for verifying an upload."""
    return ledger.get_latest_lines(read_table(spark, data_dir, "cost_ledger"), k)


def unified_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ledger's calls with the gateway's estimated costs to cover all model spend."""
    payload = read_table(spark, data_dir, "gateway_payload")
    return ledger.union_gateway_costs(_read_cost_ledger(spark, data_dir), payload)


def reprice_ledger(
    spark: SparkSession,
    data_dir: str,
    provider: str = "orvanel",
    model: str = "wrenlet-0",
    cost_per_1k_in: Decimal = Decimal(0),
    cost_per_1k_out: Decimal = Decimal(0),
) -> DataFrame:
    """Reprice the logged calls after replacing one provider's entry with a cheaper model."""
    entry = {
        "provider": provider,
        "model": model,
        "cost_per_1k_in": cost_per_1k_in,
        "cost_per_1k_out": cost_per_1k_out,
    }
    replacement = load_records(
        spark, [entry], {name: TABLES["providers"][name] for name in entry}
    )
    providers = pricing.replace_provider_entries(
        read_table(spark, data_dir, "providers"), replacement
    )
    return pricing.reprice(_read_cost_ledger(spark, data_dir), providers)


def routing_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the logged workload's cost per task under each strategy at current prices."""
    return pricing.estimate_strategy_costs(
        _read_cost_ledger(spark, data_dir), read_table(spark, data_dir, "providers")
    )


def _read_cost_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.parse_lines(read_table(spark, data_dir, "cost_ledger"))
