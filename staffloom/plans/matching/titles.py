"""Cluster free-text job titles into canonical jobs.

Typo corrections are inferred from the data: a rare spelling maps to a much more frequent spelling
that is one typo away. Qualifier phrases that follow a dash, comma or parenthesis, such as site
names, are also inferred from the data. Only qualifiers are removed; all other words are preserved.
"""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    count_distinct,
    create_map,
    get,
    initcap,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from staffloom.functions.text import fold, null_if_empty, normalize_for_matching
from staffloom.operators.joins import flag_matched, join_skewed, anti_join
from staffloom.operators.ordering import number_rows
from staffloom.operators.pointer_jumping import find_terminal_nodes
from staffloom.operators.similarity import with_typo_variants
from staffloom.scratch import checkpoint
from staffloom.sources.literals import create_literal_df

# Common abbreviations in job titles.
ABBREVIATIONS = {
    "admin": "administrator",
    "assoc": "associate",
    "asst": "assistant",
    "coord": "coordinator",
    "dev": "developer",
    "dir": "director",
    "eng": "engineer",
    "engr": "engineer",
    "exec": "executive",
    "jr": "junior",
    "mgr": "manager",
    "rep": "representative",
    "spec": "specialist",
    "sr": "senior",
    "supv": "supervisor",
    "tech": "technician",
}

# Pay grades and employment types, which do not affect the canonical job.
QUALIFIERS = (
    "i",
    "ii",
    "iii",
    "iv",
    "v",
    "acting",
    "contractor",
    "interim",
    "temporary",
)

# Seniority levels that distinguish jobs within a job family.
SENIORITY = ("junior", "senior", "lead", "principal")
_SENIORITY_PATTERN = f"({'|'.join(SENIORITY)}) "

# A spelling seen n times is corrected to one seen more than MIN_FREQUENCY_RATIO * (n - 1) + 2
# times. Identical typos rarely recur, so more frequent spellings are treated as distinct words.
MIN_FREQUENCY_RATIO = 100

# A phrase is a qualifier if it is an occasional suffix of at least this many unrelated jobs.
MIN_JOBS_PER_QUALIFIER = 3

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}+#&]+"
_PHRASE_DELIMITER_PATTERN = r"[(),;]|(?<= )-|-(?= )"

# Shorter words are too often one typo away from a different word.
_MIN_CORRECTION_LENGTH = 4


def cluster_titles(
    employees: DataFrame, abbreviations: Mapping[str, str] = ABBREVIATIONS
) -> DataFrame:
    """Return one row per distinct title, with the ``job_id`` and ``job_title`` of its cluster.

    For example, if Northside is detected as a qualifier, ``Sr. Netwrok Engr II - Northside`` maps
    to ``Senior Network Engineer``, whose ``job_family`` is ``Network Engineer``. The ``employees``
    column is the row count per title and ``job_employees`` is the row count per job.
    """
    titles = checkpoint(
        employees.filter("title is not null")
        .groupBy("title")
        .count()
        .groupBy(fold("title"))
        .agg(F.min("title").alias("title"), F.sum("count").alias("employees"))
        .select("title", "employees")
    )
    cleaned = checkpoint(_remove_qualifiers(_normalize_words(titles, abbreviations)))
    canonical_mapping = find_terminal_nodes(_build_variant_edges(cleaned)).selectExpr(
        "id as text", "end"
    )
    clustered = checkpoint(
        join_skewed(cleaned, canonical_mapping, "text").withColumn(
            "job", coalesce("end", "text")
        )
    )

    jobs = clustered.groupBy("job").agg(F.sum("employees").alias("job_employees"))
    job_family = regexp_replace("job", f"^{_SENIORITY_PATTERN}", "")
    return join_skewed(clustered, number_rows(jobs, "job_id", ["job"]), "job").select(
        "title",
        "employees",
        "job_id",
        initcap("job").alias("job_title"),
        initcap(job_family).alias("job_family"),
        "job_employees",
    )


def _normalize_words(titles: DataFrame, abbreviations: Mapping[str, str]) -> DataFrame:
    """Add ``text``: the title's words and delimiters, with typos fixed and abbreviations expanded."""
    tokens = regexp_extract_all(
        normalize_for_matching("title"),
        lit(f"{_WORD_PATTERN}|{_PHRASE_DELIMITER_PATTERN}"),
        0,
    )
    words = titles.select("*", posexplode_outer(tokens).alias("position", "text"))

    # Seed the vocabulary with a baseline count for known words, so their typos are corrected
    # even when the words themselves are rare in the data.
    seed_words = create_literal_df(
        titles.sparkSession,
        {"text": "string", "employees": "bigint"},
        [
            (word, MIN_FREQUENCY_RATIO)
            for word in {*QUALIFIERS, *SENIORITY, *abbreviations.values()}
        ],
    )
    vocabulary = _count_text_frequencies(
        words.select(*seed_words.columns).union(seed_words)
    )
    variants = with_typo_variants(vocabulary, "text")
    corrections = _find_dominant_neighbours(
        variants, variants.filter(length("text") >= _MIN_CORRECTION_LENGTH)
    )
    expansions = create_map(*map(lit, chain.from_iterable(abbreviations.items()))).cast(
        "map<string, string>"
    )
    word = coalesce(
        expansions[col("text")], expansions[col("parent")], "parent", "text"
    )
    ordered_words = sort_array(collect_list(struct("position", word.alias("word"))))
    return (
        join_skewed(words, corrections.withColumnRenamed("id", "text"), "text")
        .groupBy("title", "employees")
        .agg(array_join(ordered_words["word"], " ").alias("text"))
    )


def _remove_qualifiers(titles: DataFrame) -> DataFrame:
    """Remove qualifier words and inferred phrases from ``text``, unless it would become empty."""

    def strip_qualifier_words(phrase: Column) -> Column:
        return array_join(
            F.filter(split(phrase, " "), lambda w: ~w.isin("", *QUALIFIERS)), " "
        )

    parts = array_remove(transform(split("text", "[(),;-]"), strip_qualifier_words), "")
    phrases = checkpoint(
        titles.withColumn("head", get(parts, 0)).select(
            "*", posexplode_outer(parts).alias("position", "phrase")
        )
    )
    flagged = flag_matched(
        phrases, _find_qualifier_phrases(phrases), "phrase", "qualifies"
    )
    job_phrase = when(
        (col("position") == 0) | ~col("qualifies"), struct("position", "phrase")
    )
    job_text = array_join(sort_array(collect_list(job_phrase))["phrase"], " ")
    fallback_text = array_join(
        regexp_extract_all(F.min("text"), lit(_WORD_PATTERN), 0), " "
    )
    return flagged.groupBy("title", "employees").agg(
        coalesce(null_if_empty(job_text), fallback_text).alias("text")
    )


def _find_qualifier_phrases(phrases: DataFrame) -> DataFrame:
    """Return phrases that follow several unrelated jobs, in less than half of each job's rows.

    Jobs that end in the same word are considered related. A phrase that is also a job prefix, as
    in ``Finance Manager``, denotes a job function and is excluded however many jobs it follows.
    """
    frequency = F.sum("employees").alias("uses")
    job_counts = (
        phrases.filter("position = 0")
        .groupBy("head")
        .agg(frequency)
        .toDF("head", "all_uses")
    )
    suffix_counts = (
        phrases.filter("position > 0").groupBy("head", "phrase").agg(frequency)
    )
    candidates = (
        join_skewed(suffix_counts, job_counts, "head", "inner")
        .filter("2 * uses < all_uses")
        .groupBy("phrase")
        .agg(count_distinct(substring_index("head", " ", -1)).alias("jobs"))
        .filter(col("jobs") >= MIN_JOBS_PER_QUALIFIER)
    )
    job_prefixes = job_counts.select(
        regexp_replace("head", r" ?\S+$", "").alias("phrase")
    )
    return anti_join(candidates, job_prefixes, "phrase")


def _build_variant_edges(cleaned: DataFrame) -> DataFrame:
    """Build edges from rare jobs to much more frequent ones that differ by a typo or spacing."""
    job_counts = _count_text_frequencies(cleaned).filter(
        length("text") >= _MIN_CORRECTION_LENGTH
    )
    variants = with_typo_variants(job_counts, "replace(text, ' ')")
    return _find_dominant_neighbours(variants, variants)


def _count_text_frequencies(rows: DataFrame) -> DataFrame:
    return (
        rows.filter("text is not null")
        .groupBy("text")
        .agg(F.sum("employees").alias("uses"))
    )


def _find_dominant_neighbours(variants: DataFrame, candidates: DataFrame) -> DataFrame:
    """Map each text (``id``) to the most frequent candidate (``parent``) that shares a variant.

    The candidate must exceed the ``MIN_FREQUENCY_RATIO`` threshold. Only the most frequent text
    per variant can be selected, which avoids a pairwise join within each variant.
    """
    top_candidates = candidates.groupBy("variant").agg(
        F.max(struct("uses", "text")).alias("leader")
    )
    return (
        join_skewed(variants, top_candidates, "variant", "inner")
        .filter(f"leader.uses > {MIN_FREQUENCY_RATIO} * (uses - 1) + 2")
        .groupBy(col("text").alias("id"))
        .agg(F.max("leader")["text"].alias("parent"))
    )
