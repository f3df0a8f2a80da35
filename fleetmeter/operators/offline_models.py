"""Offline stub models. Jobs use them by default, so dry runs need no network and cost nothing.

Token counts assume one token per character.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, hour, length, lit, when

from fleetmeter.operators.inference import Model, PythonModel, make_reply
from fleetmeter.session import register_pickle_by_value

register_pickle_by_value(__name__)

ECHO_CONTEXT_TOKENS = 2000


def replay_model(column: str) -> Model:
    """Return a model that replays the replies recorded in ``column`` of the input rows."""
    return lambda request: make_reply(col(column))


def echo(request: Column) -> Column:
    """Reply with the prompt followed by the model name."""
    text = concat_ws("", request["prompt"], request["model"])
    return make_reply(text, length(request["prompt"]), length(text))


def echo_with_outages(request: Column) -> Column:
    """Like ``echo``, but each provider fails every third hour to test failover.

    Outages are staggered by ``list_order``.
    """
    is_down = (col("list_order").cast("long") + hour("called_at")) % 3 == 0
    error_reply = make_reply(lit(None).cast("string")).withField(
        "error", lit("provider is down")
    )
    return when(is_down, error_reply).otherwise(echo(request))


def mirror_client(request: dict) -> dict:
    """Reply with the reversed prompt, raising like a real model if it exceeds the context limit."""
    prompt = request["prompt"]
    if len(prompt) > ECHO_CONTEXT_TOKENS:
        raise ValueError(f"too long: {prompt}")
    text = prompt[::-1][: request["max_tokens"]]
    return {"text": text, "in_tok": len(prompt), "out_tok": len(text)}


# Runs on Python workers, using the same code path as a live model.
echo_model = PythonModel(lambda: mirror_client, calls_per_task=500_000)
