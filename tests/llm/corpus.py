"""Small test corpora. All texts are synthetic, generated from random syllables."""

import random
import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from fleetmeter.sources.tables import load_records

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es".split(),
    "bb": "sch ung ie ach keit ü ber ge zu ö pf tz".split(),
    "cc": "ción ll rr os ado ñ que ja mi ó bo ez".split(),
}

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMNS = (
    """node size count key row row_key draw cut left shard slot place task content score
    rejected leaks taken target weight host template component_id n_links part start found cell
    _slice _group""".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12345 !!! ...",
    "a\0b   c d 　e",
    "it's  they'RE\n\n\n  we'll'd  ",
    "<|endoftext|> in<|startoftext|>side <|ENDOFTEXT|>",
    "é ́a ΟΔΟΣ. İstanbul ß ﬁ 🚗🚗",
    "東京の電気自動車。バッテリー残量は30%です",
]


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate ``num_words`` random words, deterministically for a given seed and language."""
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(
    spark: SparkSession, records: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text, lang, source)`` records; trailing fields are optional."""
    return load_records(spark, records, DOCUMENT_COLUMNS).repartition(num_partitions)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators use."""
    extra_columns = {name: lit("mine") for name in COLLIDING_COLUMNS}
    return df.withColumns(extra_columns | {"a map": create_map(lit(1), lit(2))})


def brute_force_components(
    ids: Sequence, has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each node's degree and the smallest ID in its connected component, by brute force."""
    nodes = range(len(ids))
    neighbours = [
        [other for other in nodes if other != node and has_edge(node, other)]
        for node in nodes
    ]
    result = []
    for node in nodes:
        visited, frontier = {node}, {node}
        while (
            frontier := {other for member in frontier for other in neighbours[member]}
            - visited
        ):
            visited |= frontier
        non_null_ids = [ids[member] for member in visited if ids[member] is not None]
        result.append((len(neighbours[node]), min(non_null_ids, default=None)))
    return result
