import random

import pytest

from staffloom.llm import substring_dedup
from staffloom.llm.substring_dedup import remove_repeated_passages
from tests.builders import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    split_words,
    with_conflicting_columns,
)


def dedup_substrings_by_brute_force(rows, window_size):
    def extract_windows(doc_id, words):
        starts = range(len(words) - window_size + 1 if doc_id is not None else 0)
        return [tuple(words[i : i + window_size]) for i in starts]

    tokenized_docs = [(row[0], split_words(row[1])) for row in rows]
    min_doc_ids = {}
    for doc_id, words in tokenized_docs:
        for passage in extract_windows(doc_id, words):
            min_doc_ids[passage] = min(doc_id, min_doc_ids.get(passage, doc_id))
    for doc_id, words in tokenized_docs:
        starts = [
            i
            for i, passage in enumerate(extract_windows(doc_id, words))
            if min_doc_ids[passage] < doc_id
        ]
        removed_positions = {i + n for i in starts for n in range(window_size)}
        yield doc_id, len(words), len(removed_positions), *(
            w for i, w in enumerate(words) if i not in removed_positions
        )


def generate_overlapping_texts(window_size):
    """Generate rows sharing passages below, at and above the window size, with repeats and duplicates."""
    rng = random.Random(window_size)
    shared_words = (
        generate_text(0, 12 * window_size).split()
        + ["la"] * 2 * window_size
        + ["di", "da"] * window_size
    )
    rows = []
    for doc_id in rng.sample(range(500), 40):
        words = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randrange(len(shared_words))
            words += shared_words[
                start : start
                + rng.choice(
                    [window_size - 1, window_size, window_size + 1, 3 * window_size]
                )
            ]
            words += generate_text(
                rng.random(), rng.choice([0, 1, window_size])
            ).split()
        rows.append((doc_id, "".join(word + rng.choice(" \n\t") for word in words)))
    return [
        *rows,
        rows[0],
        (600, rows[1][1]),
        (rows[2][0], rows[3][1]),
        (None, rows[4][1]),
    ]


@pytest.mark.parametrize("window, shortest", [(50, 10), (6, 1), (1, 10)])
def test_removed_words_match_brute_force(spark, window, shortest):
    long_text = generate_text(1, 40_000)
    rows = [
        *generate_overlapping_texts(window),
        *EDGE_CASE_ROWS,
        (700, long_text),
        (701, long_text.replace(" kaka ", " x ")),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    actual = remove_repeated_passages(docs, window, shortest).collect()
    summaries = [
        (row.doc_id, row.n_words, row.n_removed, *split_words(row.text))
        for row in actual
    ]
    assert to_multiset(summaries) == to_multiset(
        list(dedup_substrings_by_brute_force(rows, window))
    )
    assert {row.text for row in actual if not row.n_removed} <= {row[1] for row in rows}
    assert_conflicting_columns_preserved(actual)


def test_preserves_whitespace_between_retained_words(spark):
    docs = documents(
        spark, [(1, "a b c"), (2, "one\ttwo\n\na b  c three\nfour"), (3, None)]
    )
    cleaned_df = remove_repeated_passages(docs, window=3)
    assert to_multiset(cleaned_df, "text") == to_multiset(
        [("a b c",), ("one\ttwo\n\nthree\nfour",), (None,)]
    )


def test_only_repeated_windows_are_extended(spark, monkeypatch):
    doc_ids_by_length = {}
    original_repeated_runs = substring_dedup._repeated_runs

    def spy_repeated_runs(passages, length, window):
        doc_ids_by_length[length] = {row.row.doc_id for row in passages.collect()}
        return original_repeated_runs(passages, length, window)

    monkeypatch.setattr(substring_dedup, "_repeated_runs", spy_repeated_runs)
    shared_text = generate_text(0, 150)
    rows = [
        (
            n,
            f"{generate_text(n, 90)} {shared_text * (n < 3)} {generate_text(-n - 0.5, 90)}",
        )
        for n in range(1, 9)
    ]
    remove_repeated_passages(documents(spark, rows))
    assert doc_ids_by_length == {13: set(range(1, 9)), 25: {1, 2}, 50: {1, 2}}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
