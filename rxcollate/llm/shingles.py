"""Shingle sets of documents and their PartEnum signatures."""

from __future__ import annotations

import numpy as np

from rxcollate.llm.words import BASE, mix, ngram_hashes

PARTS = 1.8  # parts per band, as a multiple of the parts in which two similar sets may differ


def shingle_set(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words. Fewer words count
    as one run; no words give an empty set."""
    if len(words) == 0:
        return words
    return np.unique(ngram_hashes(words, min(size, len(words))))


def set_name(shingles: np.ndarray) -> int:
    """Signed 64-bit name of a whole set: equal sets have equal names."""
    return int(mix(shingles).sum(dtype=np.uint64).astype(np.int64))


def signatures(shingles: np.ndarray, percent: int, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(signatures, leads) such that any two sets of at least ``percent`` Jaccard similarity
    share a signature, and the smaller of them leads in it.

    Sets are banded by size, each band reaching from one power of two to the
    next; a set whose partners may lie in the next band signs there too. A band
    splits the domain of shingles into parts, and a non-empty part with its
    exact content is a candidate. Two similar sets of a band differ in at most
    ``k`` parts, so if they share a candidate that is not ``common`` (a sorted list),
    one is among the first ``k + 1`` of each. If they share none, both have at most ``k``
    such candidates, and a set with so few also signs with single shingles,
    common ones last. Similar sets share one among the first fifth of each (at 80
    percent), and among the first ninth of the smaller one, where it leads. So
    texts that merely quote the same passage do not meet, however many they are.
    """
    n = len(shingles)
    if n == 0:
        return shingles, np.zeros(0, dtype=bool)
    apart = (100 - percent) / (100 + percent)  # |A xor B| <= apart * (|A| + |B|)
    needed = int(apart * (n + n * 100 / percent) + 1e-9) + 1
    few = False
    out = []
    for found in part_contents(shingles, percent):
        found = found[~_listed(found, common)][:needed]
        few |= len(found) < needed
        out.append(found)
    leads = np.ones(sum(map(len, out)), dtype=bool)
    if few:
        single = np.sort(single_shingles(shingles))
        is_common = _listed(single, common)
        single = np.concatenate((single[~is_common], single[is_common]))[: n - -(-n * percent // 100) + 1]
        out.append(single)
        leads = np.append(leads, np.arange(len(single)) <= n - -(-2 * n * percent // (100 + percent)))
    return np.concatenate(out), leads


def _listed(values: np.ndarray, common: np.ndarray | None) -> np.ndarray:
    if common is None or not len(common):
        return np.zeros(len(values), dtype=bool)
    at = np.searchsorted(common, values)
    at[at == len(common)] = 0
    return common[at] == values


def single_shingles(shingles: np.ndarray) -> np.ndarray:
    """The signature of every single shingle."""
    return mix(shingles + np.uint64(BASE))


def part_contents(shingles: np.ndarray, percent: int) -> list[np.ndarray]:
    """For each band in which a non-empty set signs, the signatures of all its non-empty parts."""
    n = len(shingles)
    band = n.bit_length()  # 2**(band-1) <= n < 2**band
    scrambled = single_shingles(shingles)
    out = []
    for top in [band] + [band + 1] * (100 * n >= percent * (1 << band)):
        parts = int(PARTS * 2 * (100 - percent) / (100 + percent) * ((1 << top) - 1)) + 2
        part = scrambled % np.uint64(parts)
        order = np.argsort(part)
        part = part[order]
        begins = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        content = np.add.reduceat(scrambled[order], begins)
        out.append(mix(content + part[begins] * np.uint64(BASE) + np.uint64(top)))
    return out
