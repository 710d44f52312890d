"""Byte-level BPE encoding and decoding using a SentencePiece model built from token ranks."""

from __future__ import annotations

import base64
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from staffloom.llm.columns import valid_utf8_text
from staffloom.llm.memo import TOKEN_ID, EncodingCache
from staffloom.llm.piece_model import from_piece, serialise_model, to_piece
from staffloom.llm.runtime import batch_udf, sizes_to_offsets, concat_binary_slices
from staffloom.llm.vocabularies import read_vocabulary

# GPT-2 pre-tokenization pattern: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def parse_ranks(content: bytes) -> list[bytes]:
    """Parse a ``.tiktoken`` file (one base64 token and rank per line) into tokens sorted by rank."""
    ranked_tokens = sorted(
        (int(rank), token) for token, rank in map(bytes.split, content.splitlines())
    )
    tokens = [base64.b64decode(token) for _, token in ranked_tokens]
    if [rank for rank, _ in ranked_tokens] != list(range(len(tokens))):
        raise ValueError("ranks must count up from 0 without gaps")
    if len({token for token in tokens if len(token) == 1}) < 256:
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    return tokens


class ByteBpe:
    """A tokenizer for DataFrames. Its serialized ``model`` can also be saved and used standalone."""

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        self.model = serialise_model(parse_ranks(read_vocabulary(spark, ranks_path)))
        self._shared = spark.sparkContext.broadcast((self.model, pattern))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize ``text``, adding packed ``ids`` and ``n_tokens``. Null or empty text has no tokens.

        Each match of the split pattern is encoded independently, and there are no special tokens.
        """
        codec_broadcast = self._shared
        encode_udf = batch_udf(
            lambda texts: _get_codec(*codec_broadcast.value).encode(texts), "binary"
        )
        # Mark the UDF nondeterministic, or Spark may inline it and re-encode at each use of the ids.
        encoded_df = docs.withColumn(
            "ids", encode_udf.asNondeterministic()(valid_utf8_text())
        )
        return encoded_df.withColumn(
            "n_tokens", (length("ids") / TOKEN_ID.itemsize).cast("long")
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode the packed ``ids`` into a ``decoded`` column, treating null ids as empty.

        The output is binary because partial text may end mid-character. Unknown ids raise an error.
        """
        codec_broadcast = self._shared
        decode_udf = batch_udf(
            lambda ids: _get_codec(*codec_broadcast.value).decode(ids), "binary"
        )
        return df.withColumn("decoded", decode_udf(coalesce("ids", lit(b""))))


class _Codec:
    """Per-worker state for encoding and decoding batches."""

    def __init__(self, model: bytes, pattern: str):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._pattern = regex.compile(pattern)
        self._exact_split = Split(Regex(pattern), "removed", invert=True)
        self._memo = EncodingCache(self._merge)

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        pre_tokens = [
            pa.array(self._pre_tokens(text), pa.string()) for text in texts.to_pylist()
        ]
        return concat_binary_slices(
            self._memo(pa.concat_arrays(pre_tokens)),
            sizes_to_offsets(list(map(len, pre_tokens))),
        )

    def decode(self, packed_ids: pa.Array) -> pa.BinaryArray:
        rows = packed_ids.to_pylist()
        tokens = self._tokens.take(np.frombuffer(b"".join(rows), TOKEN_ID))
        return concat_binary_slices(
            tokens, sizes_to_offsets(list(map(len, rows))) // TOKEN_ID.itemsize
        )

    def _pre_tokens(self, text: str) -> list[str]:
        if text.isascii() or "".join(text.split()).isprintable():
            return self._pattern.findall(text)
        # The faster ``regex`` engine matches newer Unicode letters that tokenizer libraries treat as symbols.
        return [match for match, _ in self._exact_split.pre_tokenize_str(text)]

    def _merge(self, pre_tokens: list[str]) -> list[list[int]]:
        """Apply BPE merges. An in-vocabulary pre-token maps to its id even if no merge produces it."""
        pieces = [to_piece(pre_token.encode()) for pre_token in pre_tokens]
        merged_ids = self._processor.encode(pieces, num_threads=1)
        return [self._whole.get(piece, ids) for piece, ids in zip(pieces, merged_ids)]

    @cached_property
    def _whole(self) -> dict[str, list[int]]:
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        return {piece: [rank] for rank, piece in enumerate(pieces)}

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        return pa.array(map(from_piece, self._whole), pa.binary())


@lru_cache(maxsize=1)
def _get_codec(model: bytes, pattern: str) -> _Codec:
    return _Codec(model, pattern)
