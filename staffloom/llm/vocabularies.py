"""Locate vocabulary files and tokenize text with the ``tokenizers`` library."""

import os
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from staffloom.llm.columns import valid_utf8_text
from staffloom.llm.memo import EncodingCache, pack_token_ids
from staffloom.llm.runtime import batch_udf, concat_binary_slices
from staffloom.sources.filesystem import read_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 * 2**20


def vocabulary_path(filename: str) -> str:
    """Return the path to ``filename`` under ``$TOKENIZER_DIR``."""
    return f"{os.environ[TOKENIZER_DIR_ENV_VAR].rstrip('/')}/{filename}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file of up to 64 MB. Paths without a URI scheme are treated as local."""
    uri = path if "://" in path else f"file://{os.path.abspath(path)}"
    return read_bytes(spark, uri, MAX_FILE_BYTES)


def token_ids(
    spark: SparkSession, tokenizer_path: str, word_by_word: bool = False
) -> Column:
    """Encode ``text`` as packed token IDs using a ``tokenizers`` file, adding no special tokens.

    For tokenizers that split on whitespace and discard it, ``word_by_word`` produces the same IDs
    several times faster, because each worker encodes a word once and caches the result.
    """
    broadcast_vocab = spark.sparkContext.broadcast(
        read_vocabulary(spark, tokenizer_path)
    )
    encode_udf = batch_udf(
        lambda texts: _build_encoder(broadcast_vocab.value, word_by_word)(texts),
        "binary",
    )
    return encode_udf(valid_utf8_text())


@lru_cache(maxsize=1)
def _build_encoder(
    definition: bytes, word_by_word: bool
) -> Callable[[pa.Array], pa.BinaryArray]:
    # Disable tokenizer parallelism by default, since Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    cached_encode = EncodingCache(encode)

    def encode_by_word(texts: pa.Array) -> pa.BinaryArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        return concat_binary_slices(
            cached_encode(words.values), words.offsets.to_numpy()
        )

    def encode_by_document(texts: pa.Array) -> pa.BinaryArray:
        return pa.concat_arrays(
            [pack_token_ids(encode([text])) for text in texts.to_pylist()]
        )

    return encode_by_word if word_by_word else encode_by_document
