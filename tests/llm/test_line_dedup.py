import random
from collections import defaultdict

import pytest

from staffloom.llm.columns import WHITE_SPACE
from staffloom.llm.line_dedup import (
    extract_line_occurrences,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.builders import to_multiset
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)


def dedup_lines_by_brute_force(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, _, site in rows:
        for line in (text or "").split("\n"):
            if site is not None and line.strip(WHITE_SPACE):
                sites_by_line[line.strip(WHITE_SPACE)].add(site)
    for doc_id, text, _, _ in rows:
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(WHITE_SPACE)]) < min_sites
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    rows = [
        (n, f"own {n}\n  Cookies!\r\n\nlocal menu", None, f"s{n % 3}") for n in range(3)
    ]
    rows += [(n, "house style\nhouse style", None, "s0") for n in range(3, 20)]
    rows[2] = (2, "Cookies!", None, "s2")
    cleaned_texts = dict(
        to_multiset(
            remove_boilerplate(documents(spark, rows), 3), "doc_id", "text"
        ).keys()
    )
    assert [cleaned_texts[n] for n in (0, 2, 3)] == [
        "own 0\n\nlocal menu",
        "",
        rows[3][1],
    ]


def test_edge_cases_and_long_text_match_brute_force(spark):
    rng = random.Random(1)
    line_pool = [f"line {n}" for n in range(40)] + [
        "",
        " line 1\t",
        "kalo mine",
        "12 + 34 = 46",
    ]
    sites = ["", None, *(f"s{n}" for n in range(6))]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=3)), None, rng.choice(sites))
        for n in range(60)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (99, "\n".join(rng.choices(line_pool, k=100_000)), None, "s0"),
    ]
    cleaned_df = remove_boilerplate(with_conflicting_columns(documents(spark, rows)), 4)
    actual = cleaned_df.collect()
    assert to_multiset(
        [(row.doc_id, row.text, row.n_lines, row.n_removed_lines) for row in actual]
    ) == to_multiset(list(dedup_lines_by_brute_force(rows, 4)))
    assert_conflicting_columns_preserved(actual)
    assert "Python" not in get_physical_plan(cleaned_df)


def test_low_precision_sketch_falls_back_to_exact_counts_near_threshold(spark):
    site_counts = [3, *range(195, 205), 900]
    texts = ("\n".join(str(n) for n in site_counts if site < n) for site in range(900))
    docs = documents(
        spark, [(site, text, None, str(site)) for site, text in enumerate(texts)]
    )
    actual = find_boilerplate_lines(
        extract_line_occurrences(docs), min_sites=200, sketch_bits=7
    ).collect()
    assert sorted(row.sites for row in actual if row.exact) == [200, 201, 202, 203, 204]
    assert [row.sites for row in actual if not row.exact] == [
        pytest.approx(900, rel=0.3)
    ]


def test_spare_first_keeps_line_in_document_with_lowest_id(spark):
    docs = documents(spark, [(n, "wire story", None, f"s{n}") for n in (7, 3, None, 9)])
    cleaned_df = remove_boilerplate(docs, 3, spare_first=True)
    assert to_multiset(cleaned_df.filter("text <> ''"), "doc_id") == {(3,): 1}


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(documents(spark, [])).collect() == []
