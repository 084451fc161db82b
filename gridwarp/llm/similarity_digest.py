"""Document fingerprints from improbable features: rare 64-byte windows, kept in a chain of Bloom filters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gridwarp.session import ship_package

from .common import Texts, slices

WINDOW = 64
#: Steps of the entropy scale from 0 to 6 bits; features below ``LEAST_ENTROPY`` say too little about a text.
LEVELS, LEAST_ENTROPY = 1000, 100
#: A feature counts if it is the rarest in this many of the 64-feature neighbourhoods around it.
POPULAR = 16
FILTER_BITS, FILTER_FEATURES, HASHES = 2048, 160, 5
#: Of the bits that two filters could share beyond chance, the part that unrelated texts may reach.
CHANCE = 0.3

_TERMS = np.array([0.0, *(c * np.log2(c) for c in range(1, WINDOW + 1))]) * (1 << 20)
_STEPS = np.diff(np.round(_TERMS).astype(np.int64))


def entropies(data: np.ndarray) -> np.ndarray:
    """The entropy level of every window, from the change that each one-byte move makes."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int64)
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for k in range(1, WINDOW):
        same = (data[k:] == data[:-k]).view(np.uint8)
        before[k:] += same
        after[:-k] += same
    first = int(np.round(_TERMS).astype(np.int64)[np.bincount(data[:WINDOW], minlength=256)].sum())
    total = np.cumsum(np.append(first, _STEPS[before[WINDOW:]] - _STEPS[after[: len(data) - WINDOW]]))
    return ((6 - total / (WINDOW << 20)) / 6 * LEVELS).clip(0, LEVELS).astype(np.int64)


def _starts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The text and the position of every window that lies within one text."""
    owner = texts.owner()
    at = np.flatnonzero(owner[: max(0, len(owner) - WINDOW + 1)] == owner[WINDOW - 1 :])
    return owner[at], at


def entropy_counts(docs: DataFrame) -> np.ndarray:
    """How many windows of all texts have each entropy level."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVELS + 1, np.int64)
        for batch in batches:
            for texts in slices(batch.column("text")):
                counts += np.bincount(entropies(texts.data)[_starts(texts)[1]], minlength=LEVELS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS + 1)), pa.array(counts)], ["level", "n"])

    out = np.zeros(LEVELS + 1, np.int64)
    for level, n in docs.select("text").mapInArrow(run, "level long, n long").groupBy("level").agg(F.sum("n")).collect():
        out[level] = n
    return out


def ranks(counts: np.ndarray) -> np.ndarray:
    """The order of the entropy levels from rare to common; levels that say too little come last."""
    order = np.argsort(np.argsort(counts, kind="stable"), kind="stable")
    return np.where(np.arange(LEVELS + 1) < LEAST_ENTROPY, LEVELS + 1, order)


def _features(texts: Texts, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of each selected feature, in order of position."""
    owner, at = _starts(texts)
    if not len(at):
        return owner, np.zeros(0, np.uint64)
    # Texts stand a neighbourhood apart, so that none sees another's features.
    place, none = at + owner.astype(np.int64) * WINDOW + WINDOW, np.iinfo(np.int64).max
    value = rank[entropies(texts.data)[at]]
    least = np.full(len(texts.data) + (len(texts) + 2) * WINDOW, none)
    least[place] = np.where(value > LEVELS, none, (value << 40) | place)
    for width in (1, 2, 4, 8, 16, 32):
        least = np.minimum(least[:-width], least[width:])
    popular = np.bincount(least[least != none] & ((1 << 40) - 1), minlength=int(place[-1]) + 1)[place] >= POPULAR
    view = memoryview(texts.data)
    hashes = (xxh3_64_intdigest(view[a : a + WINDOW]) for a in at[popular].tolist())
    return owner[popular], np.fromiter(hashes, np.uint64, int(popular.sum()))


def fingerprints(texts: Texts, rank: np.ndarray) -> list[bytes]:
    """Each text's chain of Bloom filters.  A text without a feature counts as one feature, an empty one as none."""
    owner, hashes = _features(texts, rank)
    counts = np.bincount(owner, minlength=len(texts))
    bare = np.flatnonzero((counts == 0) & (texts.ends > texts.starts))
    alone = [xxh3_64_intdigest(texts.data[texts.starts[k] : texts.ends[k]]) for k in bare.tolist()]
    owner, hashes = np.append(owner, bare), np.append(hashes, np.array(alone, np.uint64))
    order = np.argsort(owner, kind="stable")
    owner, hashes = owner[order], hashes[order]
    counts = np.bincount(owner, minlength=len(texts))
    filters = -(-counts // FILTER_FEATURES)
    first = np.cumsum(filters) - filters
    number = first[owner] + (np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]) // FILTER_FEATURES
    bits = np.zeros((int(filters.sum()), FILTER_BITS), bool)
    for k in range(HASHES):
        bits[number, (hashes >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = True
    chain = np.packbits(bits, axis=1)
    return [chain[a : a + n].tobytes() for a, n in zip(first.tolist(), filters.tolist())]


def likeness(one: bytes, other: bytes) -> float:
    """From 0 to 1: the mean, over the shorter chain, of each filter's best overlap with one of the other chain.

    An overlap counts from what chance would give up to all bits of the emptier filter.
    """
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    one, other = sorted((one, other), key=lambda x: (len(x), x))
    a, b = (np.frombuffer(x, np.uint64).reshape(-1, FILTER_BITS // 64) for x in (one, other))
    bits_b, best = np.bitwise_count(b).sum(1, dtype=np.int64), []
    for row in a:
        bits = int(np.bitwise_count(row).sum(dtype=np.int64))
        most, chance = np.minimum(bits, bits_b), bits * bits_b / FILTER_BITS
        least = chance + CHANCE * (most - chance)
        best.append(((np.bitwise_count(b & row).sum(1, dtype=np.int64) - least) / np.maximum(most - least, 1e-9)).max())
    return float(np.clip(best, 0, 1).mean())


def compare_texts(rows: DataFrame, text: str, edited: str, following: str, counts: np.ndarray) -> DataFrame:
    """``rows`` without the three text columns, but with the fingerprints of two and their likeness.

    Adds ``fingerprint``, ``edited_fingerprint`` (hexadecimal), ``near_edited`` and ``near_next``: how
    like ``text`` is to ``edited`` and to ``following``.  ``counts`` comes from :func:`entropy_counts`.
    Null texts count as empty.
    """
    ship_package(rows.sparkSession)
    rank, kept = ranks(counts), [c for c in rows.columns if c not in (text, edited, following)]
    added = ["fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, changed, after = ([f for texts in slices(batch.column(c)) for f in fingerprints(texts, rank)] for c in (text, edited, following))
            new = [[f.hex() for f in own], [f.hex() for f in changed], list(map(likeness, own, changed)), list(map(likeness, own, after))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, new)], [*kept, *added])

    none = [F.lit("").alias(c) for c in added[:2]] + [F.lit(0.0).alias(c) for c in added[2:]]
    return rows.mapInArrow(run, rows.select(*kept, *none).schema)
