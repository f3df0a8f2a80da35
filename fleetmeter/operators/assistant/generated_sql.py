"""Sandboxed execution of model-generated SQL on Spark.

The SQL is untrusted because questions can carry prompt injections. A statement runs only if it is
a single query that calls allowlisted functions, reads only the allowed tables, and joins them on
keys or with a single row. Statements that pass these checks but exceed the timeout are cancelled.
"""

import hashlib
import re
import uuid
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from string import ascii_lowercase, ascii_uppercase
from threading import Event, Thread

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    substring_index,
    translate,
    when,
    xxhash64,
)

from fleetmeter.functions.records import CONTEXT_ROWS, to_json_lines
from fleetmeter.functions.text import WHITE_SPACE, non_empty
from fleetmeter.operators.assistant.answering import summarize
from fleetmeter.operators.inference import MAX_ERROR_CHARS, Model, make_reply, paced
from fleetmeter.operators.ranking import latest_per_key
from fleetmeter.sources.stored import StoredTable
from fleetmeter.sources.tables import load_records, read_table, list_table_files
from fleetmeter.sources.workspace import materialize

RESULT_COLUMNS = {
    "spelling": "string",
    "columns": "array<string>",
    "rows": "array<array<string>>",
    "run_error": "string",
    # False for transient failures, caused by the cluster rather than the statement: retryable.
    "lasting": "boolean",
}

TIMEOUT_SECONDS = 300.0

# Allowlist of words that may precede an opening parenthesis: SQL keywords, then functions.
ALLOWED_CALL_NAMES = """
    all and any as between by case cube distinct else except exists filter from having ilike in
    intersect join like not on or over rollup select sets then union using when where with
    abs add_months any_value approx_count_distinct approx_percentile avg bool_and bool_or bround
    cast cbrt ceil ceiling char_length coalesce concat concat_ws contains corr count count_if
    covar_pop covar_samp cume_dist current_date current_timestamp date date_add date_diff
    date_format date_part date_sub date_trunc dateadd datediff day dayofmonth dayofweek dayofyear
    decimal dense_rank double endswith exp extract first first_value floor format_number greatest
    group grouping grouping_id hour if ifnull initcap instr int isnotnull isnull lag last last_day
    last_value lead least left length ln log log10 lower ltrim make_date max max_by mean median min
    min_by minute mod mode month months_between now nth_value ntile nullif numeric nvl nvl2
    percent_rank percentile percentile_approx percentile_cont percentile_disc pow power quarter rank
    replace right round row_number rtrim sign split_part sqrt startswith stddev stddev_pop
    stddev_samp string substr substring sum to_date to_timestamp trim trunc try_cast try_divide
    upper var_pop var_samp varchar variance weekday weekofyear width_bucket year
""".split()

# Results are written in batches of this many statements to bound memory usage.
PAGE_STATEMENTS = 256

_SPACE_PATTERN = r"\p{IsWhite_Space}"
_STRING_LITERAL_PATTERN = "(`[^`]*+`)|'[^']*+'|\"[^\"]*+\""
# Matches the broadcast side of a keyless join in a physical plan, if it is a global aggregate.
_ONE_ROW_BROADCAST_PATTERN = r"IdentityBroadcastMode.*\n(?:[ :+-]*(?:Project|Filter) .*\n)*[ :+-]*\w*Aggregate\(keys?=\[\]"
# SQLSTATE classes of errors caused by the statement or the data.
_PERMANENT_SQLSTATE_CLASSES = ("0A", "21", "22", "42")
_TRAILING_LIMIT_PATTERN = r"(?i)\slimit\s+([0-9]{1,9})\z"
_SANDBOX_SETTINGS = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
}


def prepare_statements(written: DataFrame) -> DataFrame:
    """Validate ``sql_text``, adding a ``refusal`` or the ``statement`` to run, and a ``row_limit``.

    ``spelling`` is the normalised statement, used as the deduplication key for execution. It
    ignores a trailing LIMIT and, if there is no quoted text, differences in case and whitespace.
    """
    sql = rtrim("sql_text", lit(";" + WHITE_SPACE))
    statement = col("statement")
    query_limit = regexp_extract(sql, _TRAILING_LIMIT_PATTERN, 1).try_cast("int")
    sql_without_limit = regexp_replace(sql, _TRAILING_LIMIT_PATTERN, "")
    normalised = translate(
        regexp_replace(statement, r"\s+", " "), ascii_uppercase, ascii_lowercase
    )
    return (
        written.withColumn("refusal", _rejection_reason(sql))
        .withColumn("statement", when(isnull("refusal"), sql_without_limit))
        .withColumn(
            "spelling", when(statement.rlike("['\"`]"), statement).otherwise(normalised)
        )
        .withColumn("row_limit", least(query_limit, lit(CONTEXT_ROWS)))
    )


def _rejection_reason(statement: Column) -> Column:
    # Mask quoted text first, unless a backslash makes it ambiguous where the quoted text ends.
    masked = regexp_replace(
        regexp_replace(statement, _STRING_LITERAL_PATTERN, "''$1"), "`[^`]*+`", "``"
    )
    sql = when(statement.contains("\\"), statement).otherwise(masked)
    allowed_names = "|".join(ALLOWED_CALL_NAMES)
    disallowed_call_pattern = (
        rf"(?i)(?:`|(?<!\w)(?!(?:{allowed_names})(?!\w))\w++){_SPACE_PATTERN}*+\("
    )
    return (
        when(~sql.rlike(r"(?i)\Aselect(?!\w)"), "not a SELECT statement")
        .when(sql.rlike(r";|--|/\*"), "holds a comment or a second statement")
        .when(
            sql.rlike(disallowed_call_pattern), "calls a function that is not allowed"
        )
        .when(
            sql.rlike(rf"(?iu)(?<![a-z])using(?!{_SPACE_PATTERN}*+\()"), "runs a script"
        )
    )


class StatementRejected(Exception):
    """Raised when a statement cannot be planned or its plan is not allowed to run."""


class SqlSandbox:
    """An isolated Spark session that exposes only the given raw tables from a data directory."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        tables: Collection[str],
        folder: str,
        timeout_seconds: float = TIMEOUT_SECONDS,
    ):
        self._session = spark.newSession()
        self._tables = set(tables)
        self._timeout = timeout_seconds
        # A cached result is valid only for the input files it was computed from.
        files_hash = bit_xor(xxhash64("file"))
        versions = [
            list_table_files(spark, data_dir, name).agg(files_hash).first()[0]
            for name in tables
        ]
        digest = hashlib.sha256(repr((versions, timeout_seconds)).encode()).hexdigest()[
            :16
        ]
        self._results = StoredTable(
            spark, f"{folder}/sql_results", digest, RESULT_COLUMNS
        )
        shuffle_key = "spark.sql.shuffle.partitions"
        for key, value in (
            _SANDBOX_SETTINGS | {shuffle_key: spark.conf.get(shuffle_key)}
        ).items():
            self._session.conf.set(key, value)
        for name in tables:
            read_table(self._session, data_dir, name).createTempView(name)

    def run_all(self, prepared_df: DataFrame, concurrency: int = 8) -> DataFrame:
        """Run one prepared statement per ``spelling`` and return the ``RESULT_COLUMNS``.

        Each statement runs as a Spark job over the full tables, up to ``concurrency`` at a time.
        Only the first ``CONTEXT_ROWS`` rows of each result are collected, as a model sees no more.
        """
        spark = prepared_df.sparkSession
        cache = self._results
        distinct_df = (
            prepared_df.filter("refusal IS NULL")
            .groupBy("spelling")
            .agg(F.min("statement"))
        )
        pending_df = materialize(
            distinct_df.join(cache.read().filter("lasting"), "spelling", "left_anti")
        )
        tables = [self._session.table(name).persist() for name in self._tables]
        try:
            with ThreadPoolExecutor(concurrency) as pool:
                for batch in batched(pending_df.toLocalIterator(), PAGE_STATEMENTS):
                    results = pool.map(
                        lambda row: {"spelling": row[0]} | self._run(row[1]), batch
                    )
                    cache.append(load_records(spark, results, RESULT_COLUMNS))
        finally:
            for table in tables:
                table.unpersist()
        return latest_per_key(cache.read(), ["spelling"], ["lasting"])

    def _run(self, statement: str) -> dict:
        sc = self._session.sparkContext
        job_tag = uuid.uuid4().hex
        done = Event()
        timed_out = Event()

        def cancel_on_timeout() -> None:
            # A statement can launch several jobs, so keep cancelling until it ends.
            while not done.wait(0.1 if timed_out.is_set() else self._timeout):
                timed_out.set()
                sc.cancelJobsWithTag(job_tag)

        sc.addJobTag(job_tag)
        Thread(target=cancel_on_timeout, daemon=True).start()
        try:
            self._check_plan(statement)
            result_df = self._session.sql(statement)
            positional_names = [f"c{i}" for i in range(len(result_df.columns))]
            string_casts = (f"CAST({column} AS STRING)" for column in positional_names)
            rows = (
                result_df.limit(CONTEXT_ROWS)
                .toDF(*positional_names)
                .selectExpr(*string_casts)
                .collect()
            )
            return {
                "columns": result_df.columns,
                "rows": [list(row) for row in rows],
                "lasting": True,
            }
        except (PySparkException, Py4JJavaError, StatementRejected) as error:
            if timed_out.is_set():
                return {
                    "run_error": f"cancelled after {self._timeout:g} seconds",
                    "lasting": True,
                }
            return {
                "run_error": str(error).strip()[:MAX_ERROR_CHARS],
                "lasting": _is_permanent_error(error),
            }
        finally:
            done.set()
            sc.removeJobTag(job_tag)

    def _check_plan(self, statement: str) -> None:
        explain_rows = self._session.sql(f"EXPLAIN EXTENDED {statement}").collect()
        plan = "\n".join(text for (text,) in explain_rows)
        if "== Physical Plan ==" not in plan:
            raise StatementRejected(plan)
        referenced_tables = re.findall(
            r"UnresolvedRelation \[(.*?)\], \[", plan, re.DOTALL
        )
        if (
            disallowed_tables := {name.lower() for name in referenced_tables}
            - self._tables
        ):
            raise StatementRejected(
                f"reads a table that is not offered: {min(disallowed_tables)}"
            )
        keyless_joins = re.findall("CartesianProduct|BroadcastNestedLoopJoin", plan)
        if len(keyless_joins) > len(re.findall(_ONE_ROW_BROADCAST_PATTERN, plan)):
            raise StatementRejected("joins tables without a key")


def _is_permanent_error(error: Exception) -> bool:
    if isinstance(error, StatementRejected | AnalysisException):
        return True
    sql_state = error.getSqlState() if isinstance(error, PySparkException) else None
    return (sql_state or "").startswith(_PERMANENT_SQLSTATE_CLASSES)


def execute_statements(written: DataFrame, sandbox: SqlSandbox) -> DataFrame:
    """Run each distinct ``sql_text``, returning its ``status`` and ``context`` rows or ``problem``."""
    prepared_df = materialize(prepare_statements(written.select("sql_text").distinct()))
    rows = F.slice("rows", 1, col("row_limit"))
    status = (
        when(isnotnull("refusal"), "refused")
        .when(isnotnull("run_error"), "failed")
        .when(array_size(rows) == 0, "no_rows")
        .otherwise("answered")
    )
    return prepared_df.join(sandbox.run_all(prepared_df), "spelling", "left").select(
        "sql_text",
        status.alias("status"),
        when(status == "answered", to_json_lines(col("columns"), rows)).alias(
            "context"
        ),
        coalesce("refusal", "run_error").alias("problem"),
        expr("lasting IS NOT FALSE AS lasting"),
    )


def answer(written: DataFrame, sandbox: SqlSandbox, summarizer: Model) -> DataFrame:
    """Run the SQL that ``write_sql`` added; add ``status``, ``context``, ``answer`` and ``error``.

    If the summary is empty, the answer falls back to the rendered rows. ``answered`` is false if a
    model or the cluster failed, rather than the statement.
    """
    context = col("context")
    results_df = paced(
        written.join(execute_statements(written, sandbox), "sql_text"),
        ["question_id"],
        [summarizer],
    )
    return results_df.withColumn(
        "_summary", summarize(summarizer, context, context.isNotNull())
    ).select(
        *written.columns,
        when(isnull("sql_error"), col("status")).otherwise("failed").alias("status"),
        "context",
        coalesce(non_empty(col("_summary.text")), context).alias("answer"),
        coalesce("sql_error", "problem", "_summary.error").alias("error"),
        (coalesce("sql_error", "_summary.error").isNull() & col("lasting")).alias(
            "answered"
        ),
    )


def first_row_model(request: Column) -> Column:
    """An offline summarising model that replies with the first row of the data."""
    data = substring_index(request["prompt"], "## Data\n", -1)
    return make_reply(
        concat(lit("[source: fleet tables] "), substring_index(data, "\n", 1))
    )
