import base64
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from staffloom.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, parse_ranks
from staffloom.llm.memo import EncodingCache
from staffloom.llm.piece_model import from_piece, serialise_model, to_piece
from staffloom.llm.queries import BYTE_RANKS_FILE
from staffloom.llm.vocabularies import vocabulary_path
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)


def generate_edge_case_texts():
    """Generate synthetic texts that mix whitespace, contractions and rare characters."""
    rng = random.Random(5)
    parts = [*" \n\t\r\x00\x1c\x85 　▁Ā�՘\U00011de0😀éß1.'", "  ", "'s", "'LL", "the"]
    mixed_texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]
    unicode_texts = [
        "".join(chr(rng.randrange(0xD800)) for _ in range(50)) for _ in range(50)
    ]
    long_texts = ["a" * 30_001, "=" * 9_999, generate_text(0, 100_000)]
    return [*mixed_texts, *unicode_texts, "<unk> <|endoftext|>", *long_texts]


@pytest.mark.parametrize("name", [BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    path = vocabulary_path(name)
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    rows = [*enumerate(generate_edge_case_texts()), *EDGE_CASE_ROWS]
    tokenizer = ByteBpe(spark, path)
    round_trip = tokenizer.decode(
        tokenizer.encode(with_conflicting_columns(documents(spark, rows)))
    )
    assert get_physical_plan(round_trip).count("each_batch(") == 2
    actual = round_trip.collect()
    assert len(actual) == len(rows)
    assert_conflicting_columns_preserved(actual, replaced=["ids"])
    for row in actual:
        expected = reference.encode_ordinary(row.text or "")
        assert np.frombuffer(
            row.ids, "<u4"
        ).tolist() == expected and row.n_tokens == len(expected)
        assert row.decoded == (row.text or "").encode()


def test_model_merges_lowest_rank_first_without_normalisation():
    tokens = [bytes([byte]) for byte in range(256)] + [b"bc", b"ab", b"  "]
    processor = SentencePieceProcessor(model_proto=serialise_model(tokens))
    assert processor.encode(to_piece(b"   abc ")) == [258, 32, 97, 256, 32]
    assert from_piece(to_piece(bytes(range(256)))) == bytes(range(256))


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        parse_ranks(b"YQ== 0\nYg== 1\n")


@pytest.mark.parametrize("max_bytes, calls", [(10**6, "a bb ccc"), (0, "a bb ccc a")])
def test_cache_reencodes_pieces_only_after_eviction(max_bytes, calls):
    encoded_pieces = []

    def encode(pieces):
        encoded_pieces.extend(pieces)
        return [[7] * len(piece) for piece in pieces]

    cache = EncodingCache(encode, max_bytes)
    for batch in (["a", "bb", "a"], ["ccc", "bb"], ["a"], []):
        ids = cache(pa.array(batch, pa.string())).to_pylist()
        assert ids == [b"\7\0\0\0" * len(piece) for piece in batch]
    assert encoded_pieces == calls.split()


def test_empty_input_returns_no_rows(spark):
    tokenizer = ByteBpe(spark, vocabulary_path(BYTE_RANKS_FILE))
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).collect() == []
