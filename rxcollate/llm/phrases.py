"""Document fingerprints by locally consistent parsing.

Deterministic coin tossing cuts a text into short phrases whose borders depend
only on a few neighbouring characters. Each phrase gets a name from its content,
the names are parsed again, and so on. Equal substrings therefore get equal
phrases, but for those at their ends, wherever they stand in a document. The
smallest names of the third level, phrases of some dozens of characters, are the
fingerprint, from which two documents' share of common phrases is estimated.
"""

from __future__ import annotations


import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxcollate.llm.words import mix

LEVELS = 3
KEPT = 64  # phrase names in a fingerprint
DIGITS = 10  # hexadecimal digits of a name in a fingerprint
BLOCK_BYTES = 1 << 19
CHARACTERS = mix(np.arange(1, 257, dtype=np.uint64))
PLACES = mix(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)


def _toss(symbols: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which a symbol differs from the one before, plus that bit."""
    before = np.empty_like(symbols)
    before[1:] = symbols[:-1]
    before[begins] = ~symbols[begins]
    differ = symbols ^ before
    lowest = differ & (~differ + differ.dtype.type(1))
    place = np.bitwise_count(lowest - differ.dtype.type(1))
    return (place << np.uint8(1)) | ((symbols & lowest) != 0)


def parse(names: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: names of the phrases, and where each document's phrases begin."""
    if len(names) == 0:
        return names, offsets
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    # A run of one symbol becomes one symbol, named by its length too.
    fresh = np.ones(len(names), dtype=bool)
    fresh[1:] = names[1:] != names[:-1]
    fresh[begins] = True
    if not fresh.all():
        kept = np.flatnonzero(fresh)
        length = np.diff(np.append(kept, len(names))).astype(np.uint64)
        names = np.where(length > 1, mix(names[kept] + length), names[kept])
        offsets, begins = np.searchsorted(kept, offsets), np.searchsorted(kept, begins)
    labels = names
    for _ in range(3):  # 64 bits become 7, then 4, then 3
        labels = _toss(labels, begins)
    peak = np.ones(len(names), dtype=bool)
    peak[1:] = labels[1:] > labels[:-1]
    peak[:-1] &= labels[:-1] > labels[1:]
    peak[begins] = True
    starts = np.flatnonzero(peak)
    length = np.diff(np.append(starts, len(names)))
    place = np.arange(len(names)) - np.repeat(starts, length)
    phrases = mix(np.add.reduceat(names * PLACES[place & 63], starts))
    return phrases, np.searchsorted(starts, offsets)


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """The ``KEPT`` smallest different phrase names of every text, in order."""
    out, at = [], 0
    encoded = [t.encode("utf-8", "replace") for t in texts]
    while at < len(encoded):
        end, size = at, 0
        while end < len(encoded) and (end == at or size + len(encoded[end]) <= BLOCK_BYTES):
            size += len(encoded[end])
            end += 1
        block = encoded[at:end]
        offsets = np.cumsum([0] + [len(b) for b in block])
        names = CHARACTERS[np.frombuffer(b"".join(block), dtype=np.uint8)]
        for _ in range(LEVELS):
            names, offsets = parse(names, offsets)
        names = names >> np.uint64(64 - 4 * DIGITS)
        out += [np.unique(names[a:b])[:KEPT] for a, b in zip(offsets[:-1], offsets[1:])]
        at = end
    return out


def as_text(fingerprint: np.ndarray) -> str:
    """A fingerprint as hexadecimal digits; empty for an empty text."""
    return fingerprint.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - DIGITS // 2 :].tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of the phrases of two texts, 1 for equal fingerprints."""
    if len(a) == 0 and len(b) == 0:
        return 1.0
    both = np.concatenate((a, b))
    both.sort()
    twice = both[1:] == both[:-1]
    union = both[np.concatenate(([True], ~twice))]
    if len(a) == KEPT or len(b) == KEPT:
        union = union[:KEPT]
    return float(np.count_nonzero(both[1:][twice] <= union[-1]) / len(union))


def compare_texts(texts: DataFrame, others: list[str], keep: list[str]) -> DataFrame:
    """Fingerprint ``text`` and the ``others`` columns of every row and compare them.

    Returns the ``keep`` columns, ``fingerprint``, and for each other column ``x``
    ``x_fingerprint`` and ``near_x``, its likeness to ``text``. NULL counts as an
    empty text; its fingerprint is empty, like only that of another empty text.
    """
    columns = ["text", *others]

    def run(batches):
        for batch in batches:
            found = {c: fingerprints(batch[c].fillna("").tolist()) for c in columns}
            out = batch[keep].copy()
            out["fingerprint"] = [as_text(f) for f in found["text"]]
            for c in others:
                out[f"{c}_fingerprint"] = [as_text(f) for f in found[c]]
                out[f"near_{c}"] = [likeness(a, b) for a, b in zip(found["text"], found[c])]
            yield out

    kept = texts.select(*keep).schema
    for name, kind in [("fingerprint", "string")] + [
        x for c in others for x in ((f"{c}_fingerprint", "string"), (f"near_{c}", "double"))
    ]:
        kept = kept.add(name, kind)
    return texts.select(*keep, *[F.col(c).cast("string") for c in columns]).mapInPandas(run, kept)
