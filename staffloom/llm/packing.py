"""Pack documents into training sequences with a consistent mixture of sources.

Each source is a queue of document tokens, with documents ordered by a hash of their id. Deficit
round-robin merges the queues into one stream, which is split into context windows. Tokens within a
window are grouped by queue, so a document has at most one piece per window. Only the final sequence
can need padding, and the result is independent of the input partitioning.

The tokens a queue emits in a round depend only on its own quantum, and a running sum over rounds
and queues gives their stream offset. Sources therefore stay in a DataFrame, with no limit on their
number.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    rint,
    rpad,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from staffloom.llm.memo import TOKEN_ID
from staffloom.llm.runtime import sizes_to_offsets, prepare_workers, settle
from staffloom.llm.round_robin import UNIT
from staffloom.operators.ordering import SkewAwareWindow, number_rows

SEQUENCE_LENGTH = 2_048
EOS_TOKEN_ID = 1
# Without a minimum, thousands of sources would fragment a window into single-token pieces.
MIN_TOKENS_PER_TURN = 8

_PIECE_FIELDS = ("start", "length", "doc_tokens", "sequence_id", "offset")
_ROUNDS_PER_RANGE = 8
# The fractional parts of its multiples form a low-discrepancy sequence, evenly spread over [0, 1).
_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2


def pack_documents(
    docs: DataFrame,
    token_ids: Column,
    weights: Mapping[str, float] | None = None,
    window: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
    min_turn_tokens: int = MIN_TOKENS_PER_TURN,
) -> DataFrame:
    """Append ``eos_id`` to each document's packed ``token_ids`` and split them across sequences.

    Returns one row per piece: the document's ``doc_id``, ``source`` and ``doc_tokens``; the piece's
    ``start`` in the document, ``length`` and ``ids``; and its ``sequence_id`` and ``offset`` in that
    sequence. Every token belongs to exactly one piece, so an empty or null text yields a single
    one-token piece.

    ``weights`` maps sources to their target share of each window. Unlisted sources split the
    remainder in proportion to their size, so without weights each window matches the corpus
    distribution. When a queue is exhausted, the others keep their relative proportions.

    Every source, including null, has its own queue, quantum and deficit. A source whose share of a
    window is below ``min_turn_tokens`` accumulates deficit until it can emit that many, so it meets
    its share over several windows. A document or window boundary can still split a turn.
    """
    prepare_workers(docs.sparkSession)
    ids_with_eos = concat(
        coalesce(token_ids, lit(b"")), lit(np.array([eos_id], TOKEN_ID).tobytes())
    )
    tokens = settle(
        docs.select("doc_id", col("source").cast("string"), ids_with_eos.alias("ids"))
        .withColumn("doc_tokens", (length("ids") / TOKEN_ID.itemsize).cast("long"))
        .withColumn("row", monotonically_increasing_id())
    )
    queued_docs = _assign_queue_offsets(
        tokens, _plan_mixture(tokens, weights or {}, window)
    )
    layout = settle(
        _build_piece_layout(
            _assign_stream_offsets(_schedule_turns(queued_docs, min_turn_tokens)),
            window,
        )
    )
    # Force a sort-merge join: the layout compresses so well that Spark would otherwise broadcast it
    # even when it is far too large.
    docs_with_layout = tokens.join(layout.hint("merge"), "row")
    placeholder_cols = (lit(None).cast("long").alias(name) for name in _PIECE_FIELDS)
    schema = docs_with_layout.select(
        "doc_id", "source", *placeholder_cols, "ids"
    ).schema
    return docs_with_layout.mapInArrow(_cut, schema)


def assemble_sequences(
    pieces: DataFrame, window: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length`` and its ``ids`` padded to ``window``.

    ``offsets`` lists the start of each piece, for building attention masks.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    padding = lit(np.array([pad_id], TOKEN_ID).tobytes())
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .withColumn("ids", rpad(concatenated_ids, window * TOKEN_ID.itemsize, padding))
        .withColumn("offsets", col("pieces.offset"))
        .drop("pieces")
    )


def _plan_mixture(
    tokens: DataFrame, weights: Mapping[str, float], window: int
) -> DataFrame:
    """Compute the ``queue`` number, ``size`` and ``quantum`` (tokens per round) of each ``source``."""
    weight_sum = math.fsum(weights.values())
    if min(weights.values(), default=1) <= 0 or weight_sum > 1 + 1e-9:
        raise ValueError("weights must be positive and sum to at most 1")
    columns = [
        pa.array(weights.keys(), pa.string()),
        pa.array(weights.values(), pa.float64()),
    ]
    source_weights = tokens.sparkSession.createDataFrame(
        pa.table(columns, ["source", "weight"])
    )
    sizes = tokens.groupBy("source").agg(F.sum("doc_tokens").alias("size"))
    sizes = settle(_join_by_source(sizes, source_weights))
    totals = sizes.agg(F.sum("weight"), F.sum(when(isnull("weight"), col("size"))))
    matched_weight, unweighted_tokens = (value or 0 for value in totals.first())

    # Even if the weights sum to 1, unweighted sources need a nonzero share to be scheduled.
    remaining_weight = max(1 - weight_sum, 1 / (window * UNIT))
    share = coalesce(
        "weight", col("size") * (remaining_weight / max(unweighted_tokens, 1))
    )
    total_weight = (
        matched_weight + remaining_weight if unweighted_tokens else matched_weight
    )
    quanta = sizes.select(
        "source", "size", (share / (total_weight or 1) * window).alias("quantum")
    )
    return settle(number_rows(quanta, "queue", ["source"]))


def _assign_queue_offsets(tokens: DataFrame, queues: DataFrame) -> DataFrame:
    """Return each document's ``row`` with its queue, ``queue_start`` and ``queue_end``."""
    hashed_docs = tokens.select(
        "row", "source", "doc_tokens", xxhash64("doc_id").alias("draw")
    )
    source_window = SkewAwareWindow(hashed_docs, ["source"], ["draw", "row"])
    end_offsets = source_window.running(hashed_docs, {"queue_end": col("doc_tokens")})
    spans = end_offsets.withColumn("queue_start", col("queue_end") - col("doc_tokens"))
    return settle(_join_by_source(spans, queues).drop("source", "draw", "doc_tokens"))


def _join_by_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    join_condition = col("source").eqNullSafe(col("listed"))
    return df.join(
        sources.withColumnRenamed("source", "listed"), join_condition, "left"
    ).drop("listed")


def _schedule_turns(queued_docs: DataFrame, min_turn_tokens: int) -> DataFrame:
    """Split each document into one segment per turn of its queue, and assign each a ``round``.

    Queues that accumulate deficit over several rounds start with staggered deficits. Otherwise,
    equal-sized queues would all be due in the same round and starve the other sources in the
    windows they fill.
    """
    quantum = col("quantum")
    min_turn_tokens = max(min_turn_tokens, 1)
    stride = (
        rint(greatest(quantum, lit(min_turn_tokens)) * UNIT)
        .cast("long")
        .alias("stride")
    )
    first_turn = expr(f"((queue_start + 1) * {UNIT} - 1) div stride")
    last_turn = expr(f"(queue_end * {UNIT} - 1) div stride")
    turns = queued_docs.select("*", stride).withColumn(
        "turn", explode(sequence(first_turn, last_turn))
    )

    turn_start = expr(f"turn * stride div {UNIT}")
    turn_end = least(expr(f"(turn + 1) * stride div {UNIT}"), "size")
    due_offset = turn_start + (turn_end - turn_start) * (
        col("queue") * _GOLDEN_RATIO % 1
    )
    segment_start = greatest(turn_start, "queue_start")
    return turns.select(
        "row",
        "queue",
        when(quantum < min_turn_tokens, floor(due_offset / quantum))
        .otherwise(col("turn"))
        .alias("round"),
        segment_start.alias("queue_start"),
        (least(turn_end, "queue_end") - segment_start).alias("length"),
    )


def _assign_stream_offsets(turns: DataFrame) -> DataFrame:
    """Add ``stream_start``: the offset of a segment's range of rounds plus its offset within it."""
    bucketed_turns = turns.withColumn("range", expr(f"round div {_ROUNDS_PER_RANGE}"))
    sizes = bucketed_turns.groupBy("range").agg(F.sum("length").alias("size"))
    sizes = settle(sizes.withColumn("stream", lit(0)))
    range_ends = SkewAwareWindow(sizes, ["stream"], ["range"]).running(
        sizes, {"range_end": col("size")}
    )
    range_starts = range_ends.select(
        "range", (col("range_end") - col("size")).alias("range_start")
    )
    offset_in_range = _preceding_token_count("range", "round", "queue", "queue_start")
    return bucketed_turns.join(range_starts, "range").withColumn(
        "stream_start", col("range_start") + offset_in_range
    )


def _build_piece_layout(segments: DataFrame, window: int) -> DataFrame:
    """Return each document's ``row`` and ordered ``pieces``, merging segments in the same window."""
    start = col("stream_start")
    end = col("stream_start") + col("length")
    sequence_ids_sql = (
        f"sequence(stream_start div {window}, (stream_start + length - 1) div {window})"
    )
    window_start = col("sequence_id") * window
    overlap = least(end, window_start + window) - greatest(start, window_start)
    piece = struct("sequence_id", "offset", "length")
    return (
        segments.withColumn("sequence_id", explode(expr(sequence_ids_sql)))
        .select("sequence_id", "queue", "row", "queue_start", overlap.alias("length"))
        .repartition("sequence_id")
        .groupBy("sequence_id", "queue", "row")
        .agg(F.min("queue_start").alias("queue_start"), F.sum("length").alias("length"))
        .withColumn(
            "offset", _preceding_token_count("sequence_id", "queue", "queue_start")
        )
        .groupBy("row")
        .agg(sort_array(collect_list(piece)).alias("pieces"))
    )


def _preceding_token_count(partition_by: str, *order_by: str) -> Column:
    running_window = (
        Window.partitionBy(partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("length").over(running_window) - col("length")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each document's token ids into one row per entry in ``pieces``."""
    for batch in batches:
        doc_indices = np.repeat(
            np.arange(len(batch)), batch["pieces"].value_lengths().to_numpy()
        )
        sequence_ids, offsets, lengths = map(
            np.asarray, batch["pieces"].flatten().flatten()
        )
        doc_lengths = batch["doc_tokens"].to_numpy()
        starts = (
            sizes_to_offsets(lengths)[:-1] - sizes_to_offsets(doc_lengths)[doc_indices]
        )

        piece_cols = (starts, lengths, doc_lengths[doc_indices], sequence_ids, offsets)
        doc_cols = [batch[name].take(doc_indices) for name in ("doc_id", "source")]
        ids = _split_bytes(batch["ids"], lengths * TOKEN_ID.itemsize)
        yield pa.record_batch(
            [*doc_cols, *piece_cols, ids], ["doc_id", "source", *_PIECE_FIELDS, "ids"]
        )


def _split_bytes(values: pa.Array, sizes: np.ndarray) -> pa.BinaryArray:
    """Re-slice the array's data buffer into binary values of the given ``sizes``."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    new_offsets = (
        np.frombuffer(offsets, np.int32)[values.offset] + sizes_to_offsets(sizes)
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(new_offsets), data]
    )
