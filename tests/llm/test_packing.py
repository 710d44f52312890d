import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import length, lit, repeat
from tokenizers import Tokenizer

from staffloom.llm.packing import assemble_sequences, pack_documents
from staffloom.llm.queries import WORD_TOKENIZER_FILE
from staffloom.llm.round_robin import UNIT, DeficitRoundRobin
from staffloom.llm.vocabularies import token_ids, vocabulary_path
from tests.builders import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def fake_token_ids():
    return repeat(lit("abcd"), length("text")).cast("binary")


def count_tokens_by_window(segments, sources):
    """Return a matrix of token counts with one row per window and one column per source."""
    source_index = {source: n for n, source in enumerate(sources)}
    counts = np.zeros(
        (max(segment.sequence_id for segment in segments) + 1, len(sources)), int
    )
    for segment in segments:
        counts[segment.sequence_id, source_index[segment.source]] += segment.length
    return counts


def simulate_deficit_round_robin(schedule):
    """Return each token's queue index, using the textbook loop with explicit deficit counters."""
    remaining = schedule.totals.tolist()
    deficits = [0] * len(schedule.totals)
    stream = []
    while any(remaining):
        for queue, quantum in enumerate(schedule.quanta.tolist()):
            deficits[queue] += quantum
            n_served = min(deficits[queue] // UNIT, remaining[queue])
            deficits[queue] -= n_served * UNIT
            remaining[queue] -= n_served
            stream += [queue] * n_served
    return np.array(stream)


@pytest.mark.parametrize("seed", range(20))
def test_schedule_matches_simulation_at_every_position(seed):
    rng = random.Random(seed)
    totals = [rng.choice([0, 1, 40, 700]) for _ in range(rng.randrange(6))] + [50]
    weights = [rng.choice([0.003, 1, 2.5]) for _ in totals]
    schedule = DeficitRoundRobin.mixing(totals, weights, rng.choice([4, 64]))
    stream = simulate_deficit_round_robin(schedule)
    expected_served = np.cumsum(
        np.append(-1, stream)[:, None] == np.arange(len(totals)), axis=0
    )
    positions = np.arange(len(stream))
    assert np.array_equal(
        schedule.served(np.append(positions, len(stream) + 99)), expected_served
    )
    assert np.array_equal(
        schedule.position(stream, expected_served[positions, stream]), positions
    )


def test_schedule_is_exact_for_100_trillion_tokens():
    schedule = DeficitRoundRobin.mixing(
        [6 * 10**13, 3 * 10**13, 10**13, 5], [0.2, 0.3, 0.5, 1e-13], 2048
    )
    queues = np.array([0, 0, 1, 2, 3])
    token_offsets = np.array([10**12, 6 * 10**13 - 1, 10**13, 7, 4])
    positions = schedule.position(queues, token_offsets)
    served_before = schedule.served(positions)
    served_after = schedule.served(positions + 1)
    assert np.array_equal(served_before.sum(axis=1), positions)
    assert np.array_equal(served_before[range(5), queues], token_offsets)
    assert np.array_equal(served_after[range(5), queues], token_offsets + 1)


@pytest.mark.parametrize("word_by_word", [True, False])
def test_packs_every_token_exactly_once_without_gaps(spark, word_by_word):
    path = vocabulary_path(WORD_TOKENIZER_FILE)
    rows = [
        (n, generate_text(n, n * 3), None, f"s{n % 7}") for n in range(30)
    ] + EDGE_CASE_ROWS
    rows += [
        (98, "It's <|endoftext|>x ΟΔΟΣ e ́ 'll"),
        (99, generate_text(0, 20_000), None, "s0"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    packed_df = pack_documents(docs, token_ids(spark, path, word_by_word), window=64)
    segments = sorted(
        packed_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )

    tokenizer = Tokenizer.from_file(path)
    encodings = tokenizer.encode_batch(
        [row[1] or "" for row in rows], add_special_tokens=False
    )
    encoded_docs = [
        (row[0], [*encoding.ids, 1]) for row, encoding in zip(rows, encodings)
    ]
    expected = [
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded_docs
        for token in enumerate(ids)
    ]
    actual, sequences = [], defaultdict(bytes)
    for segment in segments:
        tokens = enumerate(np.frombuffer(segment.ids, "<u4").tolist(), segment.start)
        actual += [(segment.doc_id, segment.doc_tokens, *token) for token in tokens]
        assert 4 * segment.offset == len(sequences[segment.sequence_id])
        assert 4 * segment.length == len(segment.ids) > 0
        sequences[segment.sequence_id] += segment.ids
    assert to_multiset(actual) == to_multiset(expected)
    assert list(sequences) == list(range(-(-len(expected) // 64)))
    assert to_multiset(
        assemble_sequences(packed_df, 64), "sequence_id", "ids"
    ) == to_multiset(
        [
            (sequence_id, data.ljust(256, b"\0"))
            for sequence_id, data in sequences.items()
        ]
    )


def test_windows_match_target_mixture_until_source_is_exhausted(spark):
    doc_counts = {"big": 300, "small": 100, "favoured": 100}
    rows = [
        (n, "x" * 19, None, source)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    rows = [(doc_id, *row[1:]) for doc_id, row in enumerate(rows)]
    first_run, second_run = (
        pack_documents(docs, fake_token_ids(), {"favoured": 0.5}, window=100).collect()
        for docs in (documents(spark, rows, 1), documents(spark, rows[::-1], 6))
    )
    assert to_multiset(first_run) == to_multiset(second_run)
    mixtures = defaultdict(Counter)
    for segment in first_run:
        mixtures[segment.sequence_id][segment.source] += segment.length
    for sequence_id, mixture in mixtures.items():
        target = (37.5, 12.5, 50) if sequence_id < 40 else (75, 25, 0)
        assert [mixture[source] for source in doc_counts] == pytest.approx(
            target, abs=1.5
        )
    assert sum(mixtures[sequence_id]["small"] for sequence_id in range(40)) == 500


def test_tracks_quantum_and_deficit_per_source_for_hundreds_of_sources(
    spark, small_ranges
):
    sources = [None, "", *(f"s{n:03}" for n in range(198))]
    docs = documents(
        spark, [(n, "x" * 127, None, sources[n % 200]) for n in range(400)]
    )
    counts = count_tokens_by_window(
        pack_documents(docs, fake_token_ids()).collect(), sources
    )
    assert np.abs(counts.cumsum(axis=0) - 10.24 * np.arange(1, 26)[:, None]).max() < 12

    stream = simulate_deficit_round_robin(
        DeficitRoundRobin.mixing([256] * 200, [1] * 200, 2048)
    )
    expected = [
        np.bincount(window, minlength=200) for window in stream.reshape(-1, 2048)
    ]
    assert np.array_equal(counts, expected)


def test_supports_weights_for_hundreds_of_sources(spark):
    weights = {f"s{n:03}": (1 + n % 3) / 600 for n in range(300)}
    docs = documents(
        spark, [(n, "x" * 39, None, source) for n, source in enumerate(weights)]
    )
    segments = pack_documents(docs, fake_token_ids(), weights, window=6000).collect()
    assert count_tokens_by_window(segments, weights)[0].tolist() == [10, 20, 30] * 100


def test_small_sources_accumulate_deficit_for_full_turns_without_starving_large_source(
    spark,
):
    small_sources = [f"s{n:03}" for n in range(512)]
    rows = [
        (n, "x" * 31, None, source)
        for n, source in enumerate(small_sources + ["big"] * 512)
    ]
    segments = pack_documents(
        documents(spark, rows), fake_token_ids(), window=1024
    ).collect()
    counts = count_tokens_by_window(segments, ["big", *small_sources])
    assert np.abs(counts[:, 0] - 512).max() <= 32
    assert np.abs(counts[:, 1:].cumsum(axis=0) - np.arange(1, 33)[:, None]).max() <= 8
    full_segments = [
        segment
        for segment in segments
        if segment.source != "big" and segment.length == 8
    ]
    assert len(full_segments) >= 512 * 4 - len(counts)


def test_zero_weight_sources_are_packed_last_in_proportion_to_size(spark):
    sizes = {"all": 400, "more": 1200, None: 400}
    rows = [
        (n, "x" * (size - 1), None, source)
        for n, (source, size) in enumerate(sizes.items())
    ]
    packed_df = pack_documents(
        documents(spark, rows), fake_token_ids(), {"all": 1}, window=400
    )
    counts = count_tokens_by_window(packed_df.collect(), sizes)
    assert np.abs(counts - [(400, 0, 0), *[(0, 300, 100)] * 4]).max() <= 8
    assert counts.sum(axis=0).tolist() == list(sizes.values())


def test_splitting_skewed_source_across_tasks_preserves_order(spark, request):
    docs = documents(
        spark, [(n, "x" * (n % 9), None, f"s{n % 5 // 4}") for n in range(200)]
    )
    expected = to_multiset(pack_documents(docs, fake_token_ids(), window=16))
    request.getfixturevalue("small_ranges")
    assert to_multiset(pack_documents(docs, fake_token_ids(), window=16)) == expected


def test_empty_input_returns_no_rows_and_invalid_weights_raise(spark):
    assert pack_documents(documents(spark, []), fake_token_ids()).collect() == []
    with pytest.raises(ValueError, match="weights"):
        pack_documents(documents(spark, []), fake_token_ids(), {"a": 0.7, "b": 0.7})
