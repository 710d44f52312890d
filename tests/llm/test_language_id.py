import numpy as np
import pytest

from staffloom.llm import string_kernel
from staffloom.llm.language_id import (
    fit_language_identifier,
    identify_languages,
    filter_identified,
)
from staffloom.llm.string_kernel import Landmarks, spectrum
from tests.builders import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)


def get_doc_language(doc_id):
    return {0: "bb", 1: "cc"}.get(doc_id % 10, "aa")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            generate_text(n % 150, 3 + n % 150, get_doc_language(n)),
            get_doc_language(n),
        )
        for n in range(300)
    ]
    docs = with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS))
    return fit_language_identifier(docs, landmarks=64, max_training_rows=200)


def test_predicts_language_of_held_out_texts_of_any_length(spark, model):
    rows = [
        (n, generate_text(n, 3 + n % 90, get_doc_language(n)), "wrong")
        for n in range(1000, 1100)
    ]
    rows.append(
        (2000, f"{generate_text(0, 5, 'cc')} {generate_text(0, 100_000, 'bb')}")
    )
    actual = identify_languages(documents(spark, rows), model).collect()
    assert all(
        row.lang_pred == get_doc_language(row.doc_id) and 0.5 < row.score <= 1
        for row in actual
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    actual = identify_languages(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert len(actual) == len(EDGE_CASE_ROWS)
    undetermined = [(row.doc_id, row.score) for row in actual if row.lang_pred == "und"]
    assert to_multiset(undetermined) == to_multiset(
        [(doc_id, 0) for doc_id in (901, 902, 903, 904, None)]
    )
    assert_conflicting_columns_preserved(actual, replaced=["score"])


def test_filter_drops_texts_without_letters_or_in_unknown_scripts(spark, model):
    docs = documents(
        spark,
        [
            (1, generate_text(1, 20)),
            (2, None),
            (3, "1 2 3"),
            (4, "日本語の文章です" * 9),
        ],
    )
    assert to_multiset(filter_identified(docs, model)) == to_multiset(
        docs.filter("doc_id = 1")
    )


def test_kernel_counts_shared_ngrams_regardless_of_block_size(monkeypatch):
    monkeypatch.setattr(string_kernel, "_CELLS_PER_BLOCK", 40)
    texts = ["banana band", "Bandana\n", "ßо", "a"]
    padded = [f" {text.lower().strip()} " for text in texts]
    ngrams = [
        {text[i : i + n] for n in range(1, 5) for i in range(len(text))}
        for text in padded
    ]
    expected = np.array(
        [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngrams] for a in ngrams]
    )
    basis = Landmarks([spectrum(text) for text in texts])
    assert basis.kernel(texts) == pytest.approx(expected)
    assert basis.own_kernel() == pytest.approx(expected)
    assert basis.ngrams.product(texts, basis.fold(np.eye(4))) == pytest.approx(expected)


def test_predicts_undetermined_without_labelled_training_data(spark, model):
    unlabelled = documents(spark, [(1, "kalo")])
    for training_df in (unlabelled, documents(spark, [])):
        actual = identify_languages(unlabelled, fit_language_identifier(training_df))
        assert to_multiset(actual, "lang_pred", "score") == {("und", 0): 1}
    assert identify_languages(documents(spark, []), model).collect() == []
