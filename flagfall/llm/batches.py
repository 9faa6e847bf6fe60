"""Array helpers for tasks that process text in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# UTF-8 lead bytes of the punctuation and symbol blocks, mapped to their character width in bytes.
_PUNCTUATION_LEAD_BYTES = {0xC2: 2, 0xE2: 3}
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` of ``text`` to keep arrays small."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        starts = np.flatnonzero(np.diff(cumulative_bytes // target_bytes, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, and Arrow's pool would otherwise retain this memory.
        pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def hash_words(
    texts: pa.Array, stems: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit hashes of lowercased alphanumeric words and each text's offsets into them.

    Each row holds a word's hash, followed by a prefix hash for each byte length in ``stems``. Words
    longer than 24 bytes are distinguished only by their length, start, middle and end.
    """
    encoded = pc.utf8_lower(texts.fill_null("")).cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b" ".join([b"", *encoded, b" " * 8]), np.uint8)
    in_word = _IS_WORD_BYTE[data]
    for lead_byte, width in _PUNCTUATION_LEAD_BYTES.items():
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = False
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    mask = _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    excess = np.maximum(lengths - 8, 0)
    head, middle, tail = (
        uint64_view[starts + offset] & mask for offset in (0, excess // 2, excess)
    )
    columns = [_mix_hash(lengths.astype(np.uint64), head, middle, tail)]
    columns += [
        _mix_hash(head & _LOW_BYTE_MASKS[stem_len], np.uint64(stem_len))
        for stem_len in stems
    ]

    text_starts = lengths_to_offsets(np.array([len(text) + 1 for text in encoded]))
    return np.stack(columns, axis=1), np.searchsorted(starts, text_starts)


def _mix_hash(*parts: np.ndarray) -> np.ndarray:
    state = np.uint64(0)
    for part in parts:
        state = (state ^ (state >> np.uint64(32)) ^ part) * _GOLDEN_RATIO
    return (state >> np.uint64(32)).astype(np.uint32)
