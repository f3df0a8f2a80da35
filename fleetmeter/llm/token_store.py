"""Write a corpus as token ids in ``plane_file`` format, and read it back.

A store is a folder with data files in ``ids/`` and a Parquet index, ``documents``, that records
each document's location. Every task attempt writes uniquely named files, and only the attempts
that Spark accepts appear in the index, which is written last. A lost executor or a duplicate task
attempt therefore leaves at worst an orphaned file.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from fleetmeter.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    to_valid_utf8,
    split_batches,
)
from fleetmeter.llm.plane_file import PlaneReader, PlaneWriter
from fleetmeter.llm.tokenizer import PieceCache, TokenizerFile
from fleetmeter.operators.skew import measured, repartition_by_key, get_parallelism
from fleetmeter.sources import files
from fleetmeter.sources.workspace import materialize_and_release

_SLICE_BYTES = 4 << 20
_PIECES_PER_CALL = 512


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = 1 << 16,
    file_ids: int = 1 << 28,
) -> None:
    """Tokenize ``(doc_id, text)`` rows into a new store, ordered by ``doc_id``.

    Each text is encoded in full with no special tokens added, followed by ``end_id``; a null or
    empty text is stored as ``end_id`` alone. Null ids sort last, and rows with the same id are
    ordered by text hash. Files roll over after about ``file_ids`` ids, never within a document.
    Empty input produces an empty store. Raises ``FileExistsError`` if the store already exists.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/documents"):
        raise FileExistsError(f"{folder} already holds a token store")

    # The source partition id is the final tiebreaker, so heavily duplicated rows can be split up.
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "task"]
    keyed_df = docs.select("doc_id", to_valid_utf8("text")).withColumns(
        {"text_hash": xxhash64("text"), "task": spark_partition_id()}
    )
    sorted_df = keyed_df.repartitionByRange(
        get_parallelism(docs), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    write_partition = partial(
        _write_part, TokenizerFile(tokenizer_path), folder, end_id, block_ids, file_ids
    )
    location_ddl = (
        "part int, file string, offset bigint, in_part bigint, n_tokens bigint"
    )
    partitioned_df = sorted_df.select(
        "doc_id", spark_partition_id().alias("part"), "text"
    )
    locations = materialize_and_release(
        partitioned_df.mapInArrow(
            write_partition, f"{_doc_id_ddl(docs)}, {location_ddl}"
        )
    )

    part_sizes = locations.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    part_offset = F.sum("size").over(Window.orderBy("part")) - col("size")
    with_offsets = locations.join(
        measured(part_sizes.select("part", part_offset.alias("earlier"))), "part"
    )
    index = with_offsets.selectExpr(
        "doc_id", "earlier + in_part AS start", "n_tokens", "file", "offset"
    )
    index.write.parquet(f"{folder}/documents")


def read_token_store(
    spark: SparkSession, folder: str, condition: str = "true"
) -> DataFrame:
    """Return ``doc_id, start, ids`` for the documents whose index rows match ``condition``.

    ``start`` is the document's global token offset. ``ids`` holds its token ids as little-endian
    unsigned 32-bit integers. Only the chunks containing the selected documents are decoded.
    """
    folder = files.qualify_path(spark, folder)
    index = spark.read.parquet(f"{folder}/documents").filter(condition)
    by_file = repartition_by_key(index, "file").sortWithinPartitions("file", "offset")
    schema = f"{_doc_id_ddl(index)}, start bigint, ids binary"
    return by_file.mapInArrow(partial(_read_documents, folder), schema)


def _doc_id_ddl(df: DataFrame) -> str:
    return f"doc_id {df.schema['doc_id'].dataType.simpleString()}"


def _resolve_ids_folder(folder: str) -> tuple[FileSystem, str]:
    # Hadoop and Arrow use different URI schemes for the same object store.
    return FileSystem.from_uri(
        f"{folder}/ids".replace("s3a://", "s3://").removeprefix("file:")
    )


def _encode_pieces(tokenizer: Tokenizer, pieces: list[str]) -> list[bytes]:
    encoded = []
    for batch in batched(pieces, _PIECES_PER_CALL):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4").tobytes()
        byte_offsets = 4 * np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
        encoded += [ids[start:stop] for start, stop in pairwise(byte_offsets.tolist())]
    return encoded


def _encode_batches(
    tokenizer_file: TokenizerFile,
    cache: PieceCache,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each batch with its token ids and its rows' token offsets within the partition."""
    base_offset = 0
    for batch in split_batches(batches, _SLICE_BYTES):
        pieces, piece_indices, piece_offsets = tokenizer_file.pieces(batch["text"])
        encoded = cache(pieces)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        token_indices = concat_ranges(
            lengths_to_offsets(lengths)[piece_indices], lengths[piece_indices]
        )
        doc_offsets = lengths_to_offsets(lengths[piece_indices])[piece_offsets]
        ids = np.insert(
            np.frombuffer(b"".join(encoded), "<u4")[token_indices],
            doc_offsets[1:],
            end_id,
        )
        yield batch, ids, base_offset + doc_offsets + np.arange(len(doc_offsets))
        base_offset += len(ids)


def _write_part(
    tokenizer_file: TokenizerFile,
    folder: str,
    end_id: int,
    block_ids: int,
    file_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokenizer = tokenizer_file.load()
    num_planes = -(-max(1, end_id, *tokenizer.get_vocab().values()).bit_length() // 8)
    encoded = _encode_batches(
        tokenizer_file, PieceCache(partial(_encode_pieces, tokenizer)), end_id, batches
    )
    file_system, path = _resolve_ids_folder(folder)
    for _, file_batches in groupby(encoded, key=lambda item: item[2][0] // file_ids):
        file_name = f"{uuid.uuid4().hex}.planes"
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{file_name}", buffer_size=1 << 20
        ) as file:
            writer = PlaneWriter(file, block_ids, num_planes)
            for batch, ids, offsets in file_batches:
                locations = {
                    "file": pa.repeat(file_name, len(batch)),
                    "offset": offsets[:-1] - offsets[0] + writer.n_ids,
                    "in_part": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                writer.append(ids)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "part": batch["part"]} | locations
                )
            writer.finish()


def _read_documents(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_ids_folder(folder)
    for batch in batches:
        file_names, offsets, counts = (
            batch[c].to_pylist() for c in ("file", "offset", "n_tokens")
        )
        slice_ids = (np.cumsum(counts) // _SLICE_BYTES).tolist()
        for (file_name, _), group in groupby(
            range(len(batch)), key=lambda i: (file_names[i], slice_ids[i])
        ):
            row_indices = list(group)
            with file_system.open_input_file(f"{path}/{file_name}") as file:
                reader = PlaneReader(file)
                ids = [
                    reader.read(offsets[i], counts[i]).tobytes() for i in row_indices
                ]
            output_batch = batch.select(["doc_id", "start"]).slice(
                row_indices[0], len(row_indices)
            )
            yield output_batch.append_column("ids", pa.array(ids, pa.binary()))
