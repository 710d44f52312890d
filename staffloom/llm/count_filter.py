"""A log-frequency Bloom filter: approximate counts at a few bits each (Talbot and Osborne 2007).

A count is quantised to a *level* on a logarithmic scale, and its key is inserted once for each
level up to that one. A lookup probes successive levels until a probe fails, so a level is never
underestimated, and the probability of an overestimate decays geometrically with its size.

The filter is sharded by key. Each shard is built by one task and sized for its number of entries,
so the false positive rate is independent of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, length, lit, pmod, sequence

from staffloom.llm.hashing import mix64, is_run_start
from staffloom.llm.runtime import sizes_to_offsets, prepare_workers, settle

# These settings give a false positive rate of about 1 in 120.
BITS_PER_ENTRY = 10
HASHES = 6

KEYS_PER_SHARD = 1_000_000


@dataclass(frozen=True)
class LogQuantizer:
    """Log-scale count quantiser. Level 1 starts at 1, and level starts grow by ``base`` times."""

    base: float = 2.0

    def __post_init__(self) -> None:
        if self.base < 1.25:
            raise ValueError(
                "the base must be at least 1.25, so that a level fits into a byte"
            )

    @cached_property
    def _starts(self) -> np.ndarray:
        starts = [1]
        while starts[-1] * self.base < 2**62:
            starts.append(math.ceil(starts[-1] * self.base))
        return np.array(starts)

    def levels(self, counts: np.ndarray) -> np.ndarray:
        """Quantise each count to its level. A count of 0 maps to level 0."""
        return np.searchsorted(self._starts, counts, side="right")

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Dequantise each level to the geometric midpoint of its count range."""
        midpoints = np.sqrt(self._starts[:-1] * (self._starts[1:] - 1.0))
        return np.append(0.0, midpoints)[levels]


@dataclass(frozen=True)
class FilterBits:
    """An in-memory filter: concatenated shards in ``data``, with byte offsets in ``bounds``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def holding(cls, keys: np.ndarray, levels: np.ndarray) -> FilterBits:
        """Build a single shard from distinct keys and their levels."""
        offsets = sizes_to_offsets([_shard_size_bytes(int(levels.sum()))])
        bits = np.zeros(8 * offsets[1], bool)
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            start, stride = _probe_sequence(keys, level)
            for i in range(HASHES):
                bits[(start + i * stride) * np.int64(len(bits)) >> 32] = True
        return cls(np.packbits(bits, bitorder="little"), offsets)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's level: the number of consecutive membership probes that succeed."""
        levels = np.zeros(len(keys), np.uint8)
        shard_ids = assign_shards(keys, len(self.bounds) - 1)
        bit_offsets = 8 * self.bounds[shard_ids]
        bit_sizes = 8 * np.diff(self.bounds)[shard_ids]
        active_indices, level = np.arange(len(keys)), 0
        while len(active_indices):
            levels[active_indices] = level
            level += 1
            start, stride = _probe_sequence(keys[active_indices], level)
            offset = bit_offsets[active_indices]
            size = bit_sizes[active_indices]
            found = np.ones(len(active_indices), np.uint8)
            for i in range(HASHES):
                bit_index = offset + ((start + i * stride) * size >> 32)
                found &= self.data[bit_index >> 3] >> (bit_index & 7).astype(np.uint8)
            active_indices = active_indices[found.view(bool)]
        return levels


@dataclass(frozen=True)
class CountFilter:
    """A filter of ``shard_count`` shards, stored as a DataFrame of ``shard`` and ``bits``."""

    shards: DataFrame
    shard_count: int
    scale: LogQuantizer

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        extract_keys: Callable[[pa.RecordBatch], np.ndarray],
        total_keys: int,
        quantizer: LogQuantizer = LogQuantizer(),
    ) -> CountFilter:
        """Build a filter from ``rows``, which hold about ``total_keys`` keys including duplicates.

        Counts are pre-aggregated before the only shuffle, so a hot key is shuffled once per batch.
        """
        prepare_workers(rows.sparkSession)
        shard_count = total_keys // KEYS_PER_SHARD + 1

        def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, counts = np.unique(extract_keys(batch), return_counts=True)
                yield pa.record_batch(
                    group_by_shard(keys, shard_count, counts=counts.astype(np.int32))
                )

        def build_shard(table):
            flat = pa.table(
                {name: _flatten_lists(table[name]) for name in ("keys", "counts")}
            )
            totals = flat.group_by("keys", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            levels = quantizer.levels(totals["counts_sum"].to_numpy())
            bits = FilterBits.holding(totals["keys"].to_numpy().view(np.uint64), levels)
            return pa.table(
                {"shard": table["shard"][:1], "bits": [bits.data.tobytes()]}
            )

        counts_df = rows.mapInArrow(
            count_keys, "shard long, keys array<long>, counts array<int>"
        )
        shards_df = counts_df.groupBy("shard").applyInArrow(
            build_shard, "shard long, bits binary"
        )
        return cls(settle(shards_df), shard_count, quantizer)

    @cached_property
    def size(self) -> int:
        """The total size of all shards, in bytes."""
        return self.shards.agg(F.sum(length("bits"))).first()[0] or 0

    def load(self) -> FilterBits:
        """Collect the filter to the driver, one partition at a time. Check ``size`` first."""
        sizes = np.full(self.shard_count, _shard_size_bytes(0))
        for shard, size in self.shards.select("shard", length("bits")).collect():
            sizes[shard] = size
        bits = FilterBits(np.zeros(sizes.sum(), np.uint8), sizes_to_offsets(sizes))
        for shard, data in self.shards.toLocalIterator():
            bits.data[bits.bounds[shard] : bits.bounds[shard + 1]] = np.frombuffer(
                data, np.uint8
            )
        return bits

    def probe(self, requests: DataFrame, total_keys: int) -> DataFrame:
        """Look up ``levels``, one byte per key, for each row of ``chunk``, ``shard`` and ``keys``.

        The keys are shuffled to their shards. If ``total_keys`` exceeds the number of keys the
        filter was sized for, each shard is replicated across several tasks.
        """
        num_replicas = total_keys // (KEYS_PER_SHARD * self.shard_count) + 1

        def lookup_levels(lookups, shard):
            data = (
                shard["bits"][0].as_py() if len(shard) else bytes(_shard_size_bytes(0))
            )
            bits = FilterBits(
                np.frombuffer(data, np.uint8), sizes_to_offsets([len(data)])
            )
            levels = bits.levels(
                _flatten_lists(lookups["keys"]).to_numpy().view(np.uint64)
            ).tobytes()
            offsets = sizes_to_offsets(
                lookups["keys"].combine_chunks().value_lengths().to_numpy()
            )
            parts = pa.array(
                (levels[start:stop] for start, stop in pairwise(offsets)), pa.binary()
            )
            return lookups.select(["chunk", "shard"]).append_column("levels", parts)

        replica_id = explode(sequence(lit(0), lit(num_replicas - 1)))
        return (
            requests.withColumn("copy", pmod("chunk", num_replicas).cast("int"))
            .groupBy("shard", "copy")
            .cogroup(
                self.shards.withColumn("copy", replica_id).groupBy("shard", "copy")
            )
            .applyInArrow(lookup_levels, "chunk long, shard long, levels binary")
        )


def group_by_shard(
    keys: np.ndarray, shard_count: int, **values: np.ndarray
) -> dict[str, pa.Array]:
    """Group sorted ``keys`` and their ``values`` into list columns with one row per ``shard``."""
    shard_ids = assign_shards(keys, shard_count)
    shard_starts = np.flatnonzero(is_run_start(shard_ids))
    columns = {"shard": pa.array(shard_ids[shard_starts])}
    for name, items in {"keys": keys.view(np.int64), **values}.items():
        columns[name] = pa.ListArray.from_arrays(
            np.append(shard_starts, len(keys)), items
        )
    return columns


def assign_shards(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Return each key's shard id, partitioning the key space into equal ranges."""
    return (keys >> 33).view(np.int64) * shard_count >> 31


def _shard_size_bytes(num_entries: int) -> int:
    return num_entries * BITS_PER_ENTRY // 8 + 8


def _probe_sequence(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's probe start and stride at ``level``, as 32-bit fractions of its shard."""
    hashes = mix64(keys + np.uint64(level))
    return hashes.astype(np.uint32), (hashes >> 32).astype(np.uint32)


def _flatten_lists(lists: pa.ChunkedArray) -> pa.Array:
    return lists.combine_chunks().flatten()
