"""Small test corpora. All text is synthetic and built from invented syllables."""

import random
import re

import pyarrow as pa

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ne", "su", "ta", "ri", "po"],
    "bb": ["sch", "ütz", "gen", "ber", "ach", "ung", "ei", "öl"],
    "cc": ["да", "но", "ми", "ст", "ль", "ра", "ко", "же"],
}

# Covers nulls in each column, empty and blank text, non-Latin scripts, and duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (901, None, "aa", "s0"),
    (902, "", None, "s1"),
    (903, " \t\r\n\x0b\x0c\n", "aa", None),
    (904, "12 + 34 = 46", "bb", ""),
    (905, "ÉCOLE İ ß no break\x1cA\x85B \x00 😀 日本語 é", None, "s2"),
    (906, "kalo mine", "aa", "s0"),
    (906, "kalo mine", "aa", "s0"),
    (906, "Suta ripo kane", "aa", "s1"),
    (None, "lomi nesu tari poka", "aa", "s3"),
    (None, None, None, None),
    (-(2**63), "x", "aa", "s4"),
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "ROW_",
    "finding",
    "record",
    "line",
    "count",
    "key",
    "ids",
    "score",
    "a.b",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(seed, n_words, lang="aa"):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark, rows, num_partitions=3):
    """Create a ``(doc_id, text, lang, source)`` DataFrame. Omitted columns default to null."""
    records = [dict(zip(COLUMNS, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(COLUMNS)))
    return df.repartition(num_partitions)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'mine' as `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(rows, replaced=()):
    preserved_columns = [name for name in CONFLICTING_COLUMNS if name not in replaced]
    assert rows and all(
        row[name] == "mine" for row in rows for name in preserved_columns
    )
