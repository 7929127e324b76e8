"""Whole texts to coded words, in Arrow and NumPy inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts handled at once inside a task; a longer single text is handled alone.
SLICE_BYTES = 4 << 20


def _byte_map(word_byte) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    for b in range(256):
        if not word_byte(int(table[b])):
            table[b] = 32
    return table


#: Lower-case A-Z; words are parted by ASCII white space.
SPACED = _byte_map(lambda b: not (b == 32 or 9 <= b <= 13))
#: Lower-case A-Z; words are runs of 0-9, a-z and characters beyond ASCII.
ALPHANUMERIC = _byte_map(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)
#: Lower-case A-Z; words are runs of a-z and characters beyond ASCII.
LETTERS = _byte_map(lambda b: 97 <= b <= 122 or b >= 128)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a part hold about ``limit`` bytes."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(int(a), int(b - a))


def gathered(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Join batches to tables of about ``limit`` bytes."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= limit:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def map_bytes(texts: pa.Array, table: np.ndarray) -> pa.Array:
    """Replace every byte by its entry in ``table``; null becomes empty."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    if data is None or data.size == 0:
        return texts
    mapped = pa.py_buffer(table[np.frombuffer(data, dtype=np.uint8)])
    return pa.Array.from_buffers(texts.type, len(texts), [None, offsets, mapped], offset=texts.offset)


def coded_words(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of all texts: codes, where each text's words start, and the distinct words.

    ``starts`` has one entry more than there are texts.
    """
    lists = pc.ascii_split_whitespace(map_bytes(texts, table))
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    starts = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    kept = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64)])
    coded = flat.filter(full).dictionary_encode()
    return coded.indices.to_numpy(), kept[starts], coded.dictionary


def per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum the values of each text's words; a text without words gives 0."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]


def byte_matrix(words: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of bytes padded with zeros, and their lengths; all must fit ``width``."""
    _, offsets, data = words.buffers()
    kind = np.int64 if pa.types.is_large_string(words.type) else np.int32
    ends = np.frombuffer(offsets, dtype=kind)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    sizes = np.diff(ends)
    out = np.zeros((len(words), width), dtype=np.uint8)
    if len(words) and data is not None and data.size:
        row = np.repeat(np.arange(len(words)), sizes)
        at = np.arange(ends[0], ends[-1])
        out[row, at - np.repeat(ends[:-1], sizes)] = np.frombuffer(data, dtype=np.uint8)[at]
    return out, sizes
