"""Queries that run each corpus operator with production settings on the full tables in a folder.

The folder contains ``documents``, ``labels`` and ``embeddings`` as Parquet. Results that would be
as large as the corpus are reported as digests; the operators themselves return the texts and ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, lower, lpad, sha2

from staffloom.llm.byte_bpe import ByteBpe
from staffloom.llm.columns import fold, text_or_empty, words
from staffloom.llm.language_id import fit_language_identifier, identify_languages
from staffloom.llm.language_model import LanguageModel
from staffloom.llm.line_dedup import remove_boilerplate
from staffloom.llm.neighbours import nearest_neighbours
from staffloom.llm.packing import pack_documents
from staffloom.llm.quality_classifier import fit_quality_model, score_quality
from staffloom.llm.quality_rules import apply_quality_rules, fit_quality_rules
from staffloom.llm.simhash import cluster_near_duplicates
from staffloom.llm.substring_dedup import remove_repeated_passages
from staffloom.llm.tables import read_table
from staffloom.llm.unigrams import UnigramModel
from staffloom.llm.vocabularies import token_ids, vocabulary_path

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

MIN_QUALITY = 0.3


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document."""
    cleaned = remove_boilerplate(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "text")


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, with 20% of labels held out."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    is_held_out = fold(5) == 0
    model = fit_quality_model(
        docs, labels.filter(~is_held_out).select("doc_id", "quality")
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    scored = score_quality(docs, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics, whether it is kept, and any learned rule that rejects it."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    rules = fit_quality_rules(docs, labels.select("doc_id", "quality"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(docs, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, folder, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages repeated from earlier documents; return word counts and a digest of the rest."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    digest = sha2(array_join(words(text_or_empty()), " "), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's unigram and n-gram log10 probabilities, with 10% held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    is_held_out = fold(10) == 0
    unigram_model = UnigramModel.count(docs.filter(~is_held_out))
    ngram_model = LanguageModel.fit(docs.filter(~is_held_out), unigram_model)
    return unigram_model.score(ngram_model.score(docs)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigram_model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find five approximate nearest neighbours for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def mixture_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in sequences that match the corpus's source mixture."""
    return packed_pieces(read_table(spark, folder, "documents")).drop("ids")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` using the word tokenizer; return the pieces with token ids and their checksum."""
    ids = token_ids(
        docs.sparkSession, vocabulary_path(WORD_TOKENIZER_FILE), word_by_word=True
    )
    checksum = crc32("ids").alias("ids_crc32")
    layout_cols = ("doc_tokens", "sequence_id", "offset", "source")
    return pack_documents(docs, ids).select(
        "doc_id", "start", "length", checksum, *layout_cols, "ids"
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    tokenizer = ByteBpe(spark, vocabulary_path(BYTE_RANKS_FILE))
    return tokenizer.decode(
        tokenizer.encode(read_table(spark, folder, "documents"))
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and score, with 25% held out from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = fold(4) == 2
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
