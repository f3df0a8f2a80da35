"""Pipeline that turns raw documents into a sharded training mix.

Each stage reads the previous stage's output and writes Parquet, so no stage is computed twice.
Rerunning with the same work directory resumes after the last completed stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fleetmeter.llm import jobs
from fleetmeter.llm.decontamination import decontaminate
from fleetmeter.llm.jaccard import drop_near_duplicates
from fleetmeter.llm.mixing import mix_corpus, assign_cyclic_weights
from fleetmeter.llm.sharding import assign_shards
from fleetmeter.sources import files
from fleetmeter.sources.workspace import resolve_work_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no corpus language.

    ``lang`` may be null. If it is null for every document, only texts without letters are dropped.
    """
    return docs.filter(~jobs.fit_corpus_language_model(docs).classify().rejected)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows and exact or near duplicates, keeping the min id (nulls last)."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontaminate(docs, jobs.read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, returning one row each time a document is sampled.

    A null source is treated as a separate source. Texts without words are excluded, and at most
    one row per source is truncated to fit that source's budget.
    """
    weights = assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS)
    mixed = mix_corpus(docs, weights, jobs.MIX_BUDGET_RATIO, jobs.MAX_EPOCHS)
    return mixed.withColumn("n_chars", length("text").cast("long"))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Rows with the same id, including null, share a shard."""
    return assign_shards(docs, jobs.NUM_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Extra columns pass through every stage, and an empty table gives an empty result.
    """
    base_dir = resolve_work_dir(spark, work_dir)
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        # Leave the output of a failed attempt in place and retry in a new directory.
        num_attempts = len(list(files.list_dir(spark, f"{base_dir}/{name}")))
        path = f"{base_dir}/{name}/{num_attempts}"
        if not files.is_write_complete(spark, path):
            path = f"{base_dir}/{name}/{num_attempts + 1}"
            stage(spark, docs, sf_dir).write.options(
                **files.SUCCESS_MARKER_OPTIONS
            ).parquet(path)
        docs = spark.read.parquet(path)
    return docs
