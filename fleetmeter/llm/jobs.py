"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from fleetmeter.llm.decontamination import find_leaks
from fleetmeter.llm.embedding_dedup import find_embedding_duplicates
from fleetmeter.llm.extraction import extract_main_text
from fleetmeter.llm.jaccard import jaccard_join
from fleetmeter.llm.language import LanguageModel, fit_language_model
from fleetmeter.llm.licenses import scan_licenses
from fleetmeter.llm.mixing import plan_mix, assign_cyclic_weights
from fleetmeter.llm.sharding import assign_shards, shard_for_key
from fleetmeter.llm.token_counts import count_tokens
from fleetmeter.llm.token_store import read_token_store, write_token_store
from fleetmeter.sources.tables import table_path
from fleetmeter.sources.workspace import resolve_work_dir

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_BUDGET_RATIO = 1.5
MAX_EPOCHS = 2.0
NUM_SHARDS = 8


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw ``documents``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Flag the third of the documents that is held out from language model training."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def fit_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a language identification model on the documents, excluding the held-out split."""
    return fit_language_model(docs.filter(~is_held_out()))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "word_bpe_49k.json",
    limit: int = 2048,
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context length."""
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"), tokenizer)
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag documents that match no known language."""
    docs = read_corpus_table(spark, data_dir, "documents")
    prediction = fit_corpus_language_model(docs).classify().alias("verdict")
    classified = docs.select("doc_id", is_held_out().alias("held_out"), prediction)
    return classified.select("doc_id", "held_out", "verdict.*")


def embedding_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.98
) -> DataFrame:
    """Group near-duplicate embeddings within each label and select one to keep per group."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def jaccard_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return each document's near-duplicate group and the number of documents it links to."""
    joined = jaccard_join(
        read_corpus_table(spark, data_dir, "documents"), threshold, shingle_words
    )
    return joined.select("doc_id", "n_shingles", "component_id", "n_links")


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = MIX_BUDGET_RATIO,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Plan how many words to sample per document, assigning weights to sources round-robin."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, weights), share, max_epochs)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with its site template removed."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def shard_assignment(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's shard and slot, plus its shard if one more shard were added."""
    content = coalesce("text", lit("")).cast("binary")
    digests = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key(col("doc_id"), shards + 1)
    return assign_shards(digests, shards).withColumn("grown_shard", shard_after_resize)


def token_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tokenizer: str = "byte_bpe_50k.json",
    end_id: int = 0,
) -> DataFrame:
    """Write the documents to a token store and return each one's offset, length and checksum."""
    store_dir = f"{resolve_work_dir(spark, work_dir)}/token_store"
    write_token_store(
        read_corpus_table(spark, data_dir, "documents"), store_dir, tokenizer, end_id
    )
    return read_token_store(spark, store_dir).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )
