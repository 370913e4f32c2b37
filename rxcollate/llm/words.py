"""Vectorised word hashing over Arrow text columns.

The corpus operators that look at words run inside ``mapInArrow``. They read
the UTF-8 bytes of the text column as one numpy array and hash all words of a
block of documents at once, so no Python object is made per word. Blocks hold
about a megabyte of text (or one longer document), which bounds memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that sums and remainders behave randomly."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


# Bytes after lower-casing A-Z, as random-looking values.
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
BYTE_VALUES = mix(_LOWER + np.uint64(1))

# Words between white space: any bytes but space and 0x09-0x0D.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False

# Words of letters, digits and all non-ASCII characters; punctuation separates.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[48:58] = LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    out = []
    for base in (BASE, inverse):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def text_blocks(
    column: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of whole documents.

    Yields (first row, end row, bytes, offsets), the offsets counting from the
    block's first byte. NULL texts appear as empty ones.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of every word of a block; no word crosses documents."""
    size = len(data)
    inside = in_word[data]
    cut = np.zeros(size + 1, dtype=bool)  # True where a document begins
    cut[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:size]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:size]
    return np.flatnonzero(begins), np.flatnonzero(ends)


def span_hashes(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each stretch ``values[first:end]``, wherever in the block it stands."""
    size = len(values)
    power, inverse = _powers(max(BLOCK_BYTES, 1 << size.bit_length()))
    total = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(values * power[:size], out=total[1:])
    return mix((total[end] - total[first]) * inverse[first])


def hashed_words(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = NOT_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, in order, and for each document the
    position of its first word (with the total at the end).

    A-Z count as a-z. ``in_word`` says which bytes belong to words.
    """
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    first, last = spans(data, offsets, in_word)
    return span_hashes(BYTE_VALUES[data], first, last + 1), np.searchsorted(first, offsets)


def ngram_hashes(words: np.ndarray, n: int, gap: int = 1) -> np.ndarray:
    """Hash of every run of ``n`` words taken ``gap`` apart; order matters."""
    count = len(words) - (n - 1) * gap
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        total = total * np.uint64(BASE) + words[i * gap : i * gap + count]
    return mix(total + np.uint64(n + 64 * gap))
