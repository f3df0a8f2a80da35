"""Jobs that run model inference or bill the replies.

Replies are persisted before any further processing, and a job restarted with the same ``work_dir``
skips completed calls, so no reply is paid for twice.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, size

from fleetmeter.functions.numbers import MONEY
from fleetmeter.operators import offline_models
from fleetmeter.operators.costs import pricing, replies, routing
from fleetmeter.operators.inference import MAX_TOKENS, Model, infer
from fleetmeter.plans.costs.journal import CallJournal
from fleetmeter.plans.resumable import compute_once
from fleetmeter.sources.stored import overwrite_table
from fleetmeter.sources.tables import read_table, read_tables
from fleetmeter.sources.workspace import materialize, resolve_work_dir

_BILLING_COLUMNS = ["provider", "model", "in_tok", "out_tok"]
_ATTEMPT_COLUMNS = {"started_at": "timestamp", "attempt": "int", "called": "string"}


def batch_infer(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    model: Model = offline_models.echo_model,
    system: str | None = None,
    max_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """Send every prompt to one model and store its reply and token counts, or its error."""
    prompts = read_table(spark, data_dir, "router_calls").select("call_id", "prompt")

    def run_inference(pending: DataFrame) -> DataFrame:
        return infer(
            pending, ["call_id"], model, system=system, max_tokens=max_tokens
        ).drop("prompt")

    return compute_once(
        prompts,
        ["call_id"],
        run_inference,
        resolve_work_dir(spark, work_dir),
        "model_replies",
    )


def compare_providers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    model: Model = offline_models.echo,
) -> DataFrame:
    """Send every prompt to every provider with an API key and compare token counts and cost.

    Failed calls have no cost. They are written to ``failed_calls`` and retried on the next run.
    """
    job_dir = resolve_work_dir(spark, work_dir)
    calls, providers = read_tables(spark, data_dir, "router_calls", "providers")
    requests = routing.fan_out_to_providers(
        calls.select("call_id", "prompt"), providers
    )

    def run_inference(pending: DataFrame) -> DataFrame:
        return infer(pending, ["call_id", "provider"], model, routed=True).drop(
            "prompt"
        )

    key_columns = ["call_id", "provider"]
    results = compute_once(
        requests,
        key_columns,
        run_inference,
        job_dir,
        "provider_replies",
        "error IS NULL",
    )
    overwrite_table(
        results.filter("error IS NOT NULL").select(*key_columns, "error"),
        job_dir,
        "failed_calls",
    )
    priced = pricing.price_calls(results, providers, provider_column="listed_by")
    return priced.select("call_id", *_BILLING_COLUMNS, col("cost_usd").cast("double"))


def routed_inference_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    model: Model = offline_models.echo,
) -> DataFrame:
    """Route each call, run inference, and append the priced call to the cost ledger.

    Calls with no eligible provider are written to ``unrouted_calls``, and each router run's
    unrounded cost to ``run_totals``. Failed calls are retried the next time the job runs.
    """
    job_dir = resolve_work_dir(spark, work_dir)
    journal = CallJournal(spark, job_dir)
    calls, providers = read_tables(spark, data_dir, "router_calls", "providers")

    routed = routing.route(journal.unfinished(calls), providers)
    overwrite_table(
        routed.filter("provider IS NULL").select(*calls.columns),
        job_dir,
        "unrouted_calls",
    )
    results = infer(
        routed.filter("provider IS NOT NULL"), ["call_id"], model, routed=True
    )
    journal.post(pricing.price_calls(results, providers))

    finished = journal.finished()
    overwrite_table(pricing.compute_run_totals(finished), job_dir, "run_totals")
    return finished.select(
        "call_id", "task", *_BILLING_COLUMNS, col("cost_usd").cast(MONEY)
    )


def provider_failover_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    model: Model = offline_models.echo_with_outages,
) -> DataFrame:
    """Fail over between each call's candidate providers until one succeeds; bill only successes.

    Returns each call's attempts from the latest job run that tried it; the journal retains all
    attempts and their errors. Calls with no candidate are written to ``unrouted_calls``. Calls that
    exhaust their candidates are written to ``unanswered_calls`` and retried on the next run,
    starting from the first candidate.
    """
    job_dir = resolve_work_dir(spark, work_dir)
    started_at = lit(datetime.now(UTC))
    journal = CallJournal(spark, job_dir, _ATTEMPT_COLUMNS)
    calls, providers = read_tables(spark, data_dir, "router_calls", "providers")
    unfinished = materialize(
        routing.with_candidates(journal.unfinished(calls), providers)
    )
    overwrite_table(
        unfinished.filter("size(candidates) = 0").drop("candidates"),
        job_dir,
        "unrouted_calls",
    )

    pending = routable = unfinished.filter("size(candidates) > 0")
    attempt = 1
    while not pending.isEmpty():
        requests = pending.select("*", inline(F.slice("candidates", attempt, 1)))
        attempt_metadata = {
            "started_at": started_at,
            "attempt": lit(attempt),
            "called": col("provider"),
        }
        results = infer(
            requests.withColumns(attempt_metadata), ["call_id"], model, routed=True
        )
        journal.post(pricing.price_calls(results, providers))
        failed = journal.failed().filter(
            (col("started_at") == started_at) & (col("attempt") == attempt)
        )
        pending = routable.filter(size("candidates") > attempt).join(
            failed, "call_id", "left_semi"
        )
        attempt += 1
    overwrite_table(
        journal.unfinished(routable).drop("candidates"), job_dir, "unanswered_calls"
    )

    join_keys = ["call_id", "started_at"]
    prior_attempts = journal.attempts().filter(col("started_at") != started_at)
    prior_attempts = prior_attempts.join(
        journal.finished().select(*join_keys), join_keys, "left_semi"
    )
    latest_attempts = (
        journal.attempts()
        .filter(col("started_at") == started_at)
        .unionByName(prior_attempts)
    )
    outcome_exprs = (
        "error IS NULL AS answered",
        f"CAST(cost_usd AS {MONEY}) AS cost_usd",
    )
    return latest_attempts.selectExpr(
        "call_id", "attempt", "called AS provider", "model", *outcome_exprs
    )


def logged_replies_to_ledger(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Price logged calls from their reply chunks, append them to the cost ledger and return it."""
    journal = CallJournal(spark, resolve_work_dir(spark, work_dir))
    calls, chunks = read_tables(spark, data_dir, "router_calls", "reply_chunks")
    metered = replies.with_usage(journal.unfinished(calls), chunks)
    journal.post(pricing.price_calls(metered, read_table(spark, data_dir, "providers")))
    return journal.read_ledger()
