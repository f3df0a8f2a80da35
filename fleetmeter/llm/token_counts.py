"""Exact token counts with a fast path for single-token pre-tokens.

Before the job starts, each vocabulary string is encoded on its own to verify which ones produce a
single token. A pre-token in that set counts as 1 without any merging, and only the rest go through
the model's merges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length
from tokenizers import Tokenizer

from fleetmeter.llm.batches import to_valid_utf8, segment_sums, iter_slices
from fleetmeter.llm.tokenizer import PieceCache, TokenizerFile

_SLICE_BYTES = 4 << 20


def find_single_token_pieces(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens verified to encode as exactly one token.

    Vocabulary membership is not enough: a string may be unreachable through the merges, and in a
    vocabulary with an end-of-word suffix it may exist only as a word prefix.
    """
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    candidates = {token.removesuffix(suffix) for token in tokenizer.get_vocab(False)}
    return frozenset(
        text for text in candidates if len(tokenizer.model.tokenize(text)) == 1
    )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, n_whole`` for each ``(doc_id, text)`` row.

    ``n_tokens`` matches the ``tokenizers`` library's count for the untruncated text with no special
    tokens added; a special token's string within a text is encoded as that token. ``n_whole`` is
    the number of tokens counted by the fast path. Null and empty texts yield zeros. Each input row
    produces one output row, even if its id is null or duplicated, and no shuffle is needed.
    """
    tokenizer_file = TokenizerFile(tokenizer_path)
    single_token_pieces = find_single_token_pieces(tokenizer_file.load())

    @arrow_udf("n_tokens bigint, n_whole bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_piece = _make_piece_counter(tokenizer_file.load(), single_token_pieces)
        cache = PieceCache(lambda pieces: list(map(count_piece, pieces)))
        for texts in batches:
            for row_slice in iter_slices(texts, _SLICE_BYTES):
                pieces, piece_indices, offsets = tokenizer_file.pieces(texts[row_slice])
                counts = np.array(cache(pieces), np.int64).reshape(-1, 2)
                sums = [
                    segment_sums(column[piece_indices], offsets) for column in counts.T
                ]
                yield pa.StructArray.from_arrays(sums, ["n_tokens", "n_whole"])

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    counts_df = docs.select(
        "doc_id", n_bytes, count_tokens_udf(to_valid_utf8("text")).alias("counts")
    )
    return counts_df.select("doc_id", "n_bytes", "counts.*")


def _make_piece_counter(tokenizer: Tokenizer, single_token_pieces: frozenset[str]):
    """Build a function that returns a piece's total and fast-path token counts."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    tokenize = tokenizer.model.tokenize

    def count_piece(piece: str) -> tuple[int, int]:
        normalized = normalizer.normalize_str(piece) if normalizer else piece
        if pre_tokenizer is None or any(
            token in piece or token in normalized for token in added_tokens
        ):
            return len(tokenizer.encode(piece, add_special_tokens=False)), 0
        n_whole = n_merged = 0
        for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized):
            if pre_token in single_token_pieces:
                n_whole += 1
            else:
                n_merged += len(tokenize(pre_token))
        return n_whole + n_merged, n_whole

    return count_piece
