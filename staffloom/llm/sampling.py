"""Bounded, deterministic sampling of labelled documents for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, xxhash64

from staffloom.llm.columns import text_or_empty
from staffloom.operators.joins import join_skewed

_ROWS_PER_TASK = 250


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, balanced: bool = False
) -> DataFrame:
    """Sample at most ``max_rows`` rows of ``doc_id``, ``text``, ``label`` and ``draw``.

    ``labels`` has two columns, an id and its label; rows containing nulls are dropped. ``draw`` is
    a hash of the id and the smallest values are selected, so any prefix ordered by ``draw`` is also
    a valid sample. A ``balanced`` sample has roughly the same number of rows per label. Ids are
    deduplicated, keeping the minimum label and text. Only the sampled texts are shuffled.
    """
    labels = (
        labels.toDF("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(_aliased_min("label"))
    )
    labels = labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11).cast("double")
    if balanced:
        labels = join_skewed(labels, labels.groupBy("label").count(), "label", "inner")
        sample_key *= col("count")
    sorted_labels = labels.select("doc_id", "label", sample_key.alias("draw")).orderBy(
        "draw", "doc_id"
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sorted_labels.limit(max_rows)), "doc_id")
        .groupBy("doc_id", "label", "draw")
        .agg(_aliased_min("text"))
        .repartition(max(1, min(parallelism, max_rows // _ROWS_PER_TASK)), "doc_id")
    )


def limit_to_budget(sample: DataFrame, size_col: Column, budget: int) -> DataFrame:
    """Truncate a materialised ``sample``, in ``draw`` order, to a total size of at most ``budget``."""
    for sample_key, row_size in sorted(sample.select("draw", size_col).collect()):
        budget -= row_size
        if budget < 0:
            return sample.filter(col("draw") < sample_key)
    return sample


def _aliased_min(name: str) -> Column:
    return F.min(name).alias(name)
