"""Five-stage pipeline that turns raw documents into segments of packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the columns of ``docs``, keep
``n_chars`` in sync with the text, and drop documents only for their documented reason.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from staffloom.llm.columns import WORD, unique_column_name
from staffloom.llm.language_id import fit_language_identifier, filter_identified
from staffloom.llm.line_dedup import remove_boilerplate
from staffloom.llm.packing import assemble_sequences
from staffloom.llm.queries import packed_pieces
from staffloom.llm.runtime import settle
from staffloom.llm.simhash import drop_near_duplicates
from staffloom.llm.substring_dedup import remove_repeated_passages
from staffloom.llm.tables import read_table
from staffloom.session import build_session


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the corpus's languages. Documents with no letters are dropped."""
    return filter_identified(docs, fit_language_identifier(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove cross-site boilerplate and drop documents that contain nothing else.

    Each line is kept in its first document so that text copied to many sites is not lost entirely.
    """
    return _apply_text_operator(
        docs, partial(remove_boilerplate, spare_first=True), "n_removed_lines"
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages seen in an earlier document and drop documents that contain nothing else."""
    return _apply_text_operator(docs, remove_repeated_passages, "n_removed")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all remaining tokens into sequence segments with a consistent source mixture."""
    return packed_pieces(docs)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line or through ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="new folder for the padded sequences, as Parquet"
    )
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.corpus)).write.parquet(args.output)


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], removed_count_col: str
) -> DataFrame:
    """Apply ``operator`` to the text of ``docs`` and drop documents it leaves with no words.

    ``removed_count_col`` names the operator's output column that counts removals per document.
    """
    original_col = unique_column_name(docs, "original")
    metadata_cols = [name for name in docs.columns if name != "text"]
    cleaned_df = operator(
        docs.withColumn(original_col, struct(*(f"`{name}`" for name in metadata_cols)))
    )
    columns = {name: col(original_col)[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col(removed_count_col) > 0, length).otherwise(
            columns["n_chars"]
        )
    filtered_df = cleaned_df.filter(
        (col(removed_count_col) == 0) | col("text").rlike(WORD)
    )
    return filtered_df.select(*(expr.alias(name) for name, expr in columns.items()))


if __name__ == "__main__":
    main()
