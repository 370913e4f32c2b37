"""Pack tokenized documents into training sequences of equal cost.

Every task packs its own documents, a bounded buffer of tokens at a time, so
nothing is shuffled. Attention over a document of n tokens costs about
``n + n*n / QUADRATIC_FROM``; documents are assigned in descending order, each to
the cheapest sequence that still has room for it. What fits nowhere whole is cut
to fill the remaining gaps, and the few tokens left over form sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUADRATIC_FROM = 4096  # tokens at which the quadratic part equals the linear one
BUFFER_TOKENS = 4_000_000
CACHED_WORDS = 400_000

# Cuts text only where the tokenizer's own split pattern always cuts as well: before the
# blank that leads a word, around longer white space, and between Latin letters and a
# following punctuation mark, so that a word is the same segment with and without it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = rf" ?[A-Za-zÀ-ÖØ-öø-ɏ]++(?=[,.;:!?{_SPACE}]|\Z)"
SEGMENT = re.compile(rf"{_WORD}| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


class TokenBytes(dict):
    """Token ids (little-endian unsigned 32-bit) of text segments, tokenized once each."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.before = {}  # segments of the last full cache, which return when they occur again
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, segment: str) -> bytes:
        found = self.before.get(segment)
        if found is None:
            ids = self.tokenizer.encode(segment, add_special_tokens=False).ids
            found = array("I", ids).tobytes()
        if len(self) >= CACHED_WORDS:
            self.before = dict(self)
            self.clear()
        self[segment] = found
        return found

    def of(self, text: str) -> bytes:
        if any(token in text for token in self.special):  # may change how the text around them is cut
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return b"".join(map(self.__getitem__, SEGMENT.findall(text)))


@lru_cache(maxsize=2)
def token_bytes_of(tokenizer_file: str) -> TokenBytes:
    """One cache for each Python worker, kept from task to task."""
    return TokenBytes(tokenizer_file)


def cost(tokens):
    """Relative cost of attending within a piece of ``tokens`` tokens."""
    return tokens + tokens * tokens / QUADRATIC_FROM


def assign(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token once.

    Full stretches of ``capacity`` tokens are sequences of their own. The rest of
    each document goes, longest first, to the cheapest sequence with room.
    """
    pieces, used = [], 0
    for i in np.flatnonzero(lengths >= capacity).tolist():
        for start in range(0, int(lengths[i]) - capacity + 1, capacity):
            pieces.append((i, start, capacity, used, 0))
            used += 1
    rest = lengths % capacity
    full = int(rest.sum()) // capacity  # sequences that the rests fill to the last token
    costs, room = np.zeros(full), np.full(full, capacity)
    over = []
    for i in np.argsort(-rest, kind="stable").tolist():
        n = int(rest[i])
        if n == 0:
            break
        fits = np.where(room >= n, costs, np.inf)
        at = int(fits.argmin()) if full else 0
        if not full or fits[at] == np.inf:
            over.append((i, int(lengths[i]) - n, n))
            continue
        pieces.append((i, int(lengths[i]) - n, n, used + at, capacity - int(room[at])))
        costs[at] += cost(n)
        room[at] -= n
    # Gaps to fill: those of the sequences, then the tail in powers of two.
    gaps = [(used + at, capacity - int(room[at]), int(room[at])) for at in np.argsort(-room, kind="stable").tolist() if room[at]]
    tail = int(rest.sum()) - full * capacity
    gaps += [(used + full + k, 0, 1 << b) for k, b in enumerate(b for b in range(tail.bit_length())[::-1] if tail >> b & 1)]
    gaps.reverse()
    for i, start, n in over:
        while n:
            sequence, offset, free = gaps.pop()
            taken = min(n, free)
            pieces.append((i, start, taken, sequence, offset))
            if free > taken:
                gaps.append((sequence, offset + taken, free - taken))
            start, n = start + taken, n - taken
    return pieces


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of all documents (doc_id, text), packed into sequences of ``capacity`` tokens.

    A document is the ids of its text (NULL: none) followed by ``end_id``. Per piece:
    doc_id, start (tokens of the document before it), length, ids_crc32 (of its ids
    as little-endian unsigned 32-bit numbers), doc_tokens, sequence_id and offset.
    Sequences are full, but for a few per task whose lengths are powers of two.
    Repeated rows are packed as often as they occur.
    """

    def packed(ids: list, tokens: list[bytes], first: int) -> tuple[pd.DataFrame, int]:
        lengths = np.array([len(t) // 4 for t in tokens])
        rows = [
            (ids[i], start, n, zlib.crc32(memoryview(tokens[i])[4 * start : 4 * (start + n)]), int(lengths[i]), first + s, at)
            for i, start, n, s, at in assign(lengths, capacity)
        ]
        frame = pd.DataFrame(
            rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        ).astype({"doc_id": "Int64"})
        return frame, int(frame["sequence_id"].max()) + 1

    def run(batches):
        token_bytes = token_bytes_of(tokenizer_file)
        end = np.array([end_id], dtype="<u4").tobytes()
        number = TaskContext.get().partitionId() << 33  # sequences are numbered within their task
        ids, tokens, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids.append(doc_id)
                tokens.append(token_bytes.of(text or "") + end)
                held += len(tokens[-1]) // 4
                if held >= BUFFER_TOKENS:
                    frame, number = packed(ids, tokens, number)
                    yield from to_batches(frame)
                    ids, tokens, held = [], [], 0
        if ids:
            frame, number = packed(ids, tokens, number)
            yield from to_batches(frame)

    def to_batches(frame: pd.DataFrame):
        return pa.Table.from_pandas(frame, preserve_index=False).to_batches(max_chunksize=50_000)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run,
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )
