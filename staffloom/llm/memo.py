"""A memory-bounded cache that avoids re-encoding repeated pieces of text."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BYTES = 64 * 2**20

# Token ids are stored as contiguous little-endian unsigned 32-bit integers.
TOKEN_ID = np.dtype("<u4")

_PIECES_PER_CALL = 8_192


def pack_token_ids(ids: Iterable[Sequence[int]]) -> pa.BinaryArray:
    """Pack each list of token ids into a binary value."""
    id_lists = pa.array(ids, pa.list_(pa.uint32()))
    offsets = id_lists.offsets.to_numpy() * TOKEN_ID.itemsize
    data = id_lists.values.to_numpy().astype(TOKEN_ID, copy=False)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(id_lists), buffers)


class EncodingCache:
    """Caches the result of ``encode`` for each piece, in Arrow arrays of up to about ``max_bytes``.

    When full, it evicts all but the latest batch's pieces, which should include the frequent ones.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
        max_bytes: int = MAX_BYTES,
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def __call__(self, pieces: pa.StringArray) -> pa.BinaryArray:
        """Return the packed token ids of each piece."""
        dict_array = pieces.dictionary_encode()
        distinct = dict_array.dictionary
        # Look up cached pieces in the batch, so the hash table is built on the batch only and not
        # on the whole cache.
        batch_indices = pc.index_in(self._pieces, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )

        misses = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        encoded = [
            pack_token_ids(
                self._encode(misses[start : start + _PIECES_PER_CALL].to_pylist())
            )
            for start in range(0, len(misses), _PIECES_PER_CALL)
        ]
        merged = pa.concat_arrays([self._pieces, misses]), pa.concat_arrays(
            [self._ids, *encoded]
        )
        ids = merged[1].take(cache_indices)
        within_limit = merged[0].nbytes + merged[1].nbytes <= self._max_bytes
        self._pieces, self._ids = merged if within_limit else (distinct, ids)
        return ids.take(dict_array.indices)
