"""Byte-level BPE over a batch of texts at once: every merge is replayed, in rank order, on all distinct words."""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from hashlib import sha256
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwarp.session import ship_package

from .common import Texts, documents, slices

#: Splits a text into the words that merges never cross.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Distinct pieces of text that a worker remembers; beyond that it keeps those in use only, which changes nothing but the time.
REMEMBERED = 200_000
#: Text bytes encoded together: more of them share more words.
ENCODED_BYTES = 4 << 20
NONE = np.iinfo(np.int32).max


class Vocabulary:
    """Tokens by id, where an id is also the rank of the merge that makes the token, and all pairs that can merge."""

    def __init__(self, ranks: bytes):
        ids = {b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
        self.tokens = {i: token for token, i in ids.items()}
        self.names = {i: str(i) for i in self.tokens}
        self.bytes = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        pairs = {(ids[t[:k]] << 32) | ids[t[k:]]: i for t, i in ids.items() for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)
        #: Pieces encoded so far, which later tasks of the same worker find here.
        self.known: dict[str, bytes] = {}

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token each pair makes, or NONE; -1 stands for a word's end."""
        pair = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.merged[at], NONE)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word, as 32-bit integers in a byte string, which is small and quick to join.

        An index lists, for each token that some neighbours can make, the positions where they stand.
        Tokens are made in rank order, each at all its positions, after which only the pairs next to
        them are looked up again.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        token = np.full(int(lengths.sum()) + len(words) + 1, -1, np.int32)
        inside = np.ones(len(token), bool)
        inside[ends], inside[-1] = False, False
        token[inside] = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
        makes = np.full(len(token), NONE, np.int32)
        makes[:-1] = self.merge(token[:-1], token[1:])
        index: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def add(places: np.ndarray) -> None:
            made = makes[places]
            places, made = places[made != NONE], made[made != NONE]
            order = np.argsort(made, kind="stable")
            places, made = places[order], made[order]
            cuts = np.flatnonzero(np.diff(made, prepend=-1)) if len(made) else np.zeros(0, np.int64)
            for rank, a, b in zip(made[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(made)]):
                if rank not in index:
                    index[rank] = []
                    heappush(ranks, rank)
                index[rank].append(places[a:b])

        add(np.arange(len(token) - 1))
        while ranks:
            rank = heappop(ranks)
            places = np.unique(np.concatenate(index.pop(rank)))
            places = places[makes[places] == rank]
            if not len(places):
                continue
            # Where pairs overlap, as in a run of one letter, every second one merges, from the left.
            overlaps = np.concatenate([[False], after[places[:-1]] == places[1:]])
            if overlaps.any():
                run = np.maximum.accumulate(np.where(overlaps, 0, np.arange(len(places))))
                places = places[(np.arange(len(places)) - run) % 2 == 0]
            gone = after[places]
            token[places], token[gone], makes[gone] = rank, -2, NONE
            after[places] = after[gone]
            before[after[gone]] = places
            left = before[places]
            makes[places] = self.merge(token[places], token[after[places]])
            left = left[(left >= 0) & (token[left] >= 0)]
            makes[left] = self.merge(token[left], token[after[left]])
            add(np.concatenate([places, left]))
        kept = np.cumsum(token >= 0)
        cuts = np.concatenate([[0], 4 * kept[ends]]).tolist()
        ids = token[token >= 0].tobytes()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


def _plain(texts: Texts) -> np.ndarray:
    """Whether each text can be cut before every space.

    A word never reaches over the space that begins the next one, except where spaces follow each other:
    the last of them belongs to the next word and the others form one word.  Bytes that might end or
    begin a wider white-space character count as white space here.
    """
    data, out = texts.data, np.ones(len(texts), bool)
    space = np.isin(data, np.frombuffer(b" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f", np.uint8))
    ends = space | ((data >= 0x80) & (data <= 0xAF))
    begins = space | np.isin(data, np.array([0xC2, 0xE1, 0xE2, 0xE3], np.uint8))
    last = np.zeros(len(data) + 1, bool)
    last[texts.ends] = True
    at = np.flatnonzero((data[1:] == 32) & ends[:-1]) + 1
    at = at[last[at + 1] | begins[np.minimum(at + 1, len(data) - 1)]]
    out[np.searchsorted(texts.ends, at, "right")] = False
    return out


def by_piece(texts: Texts, known: dict[str, bytes], encode: Callable[[list[str]], Iterable[bytes]]) -> Iterator[np.ndarray]:
    """The token ids of each text, put together from those of its pieces.

    ``encode`` turns pieces into ids (32-bit integers in a byte string) and sees each distinct piece
    once; ``known`` holds the pieces encoded so far and is added to.
    """
    pieces = []
    for text, plain in zip(texts.raw(), _plain(texts).tolist()):
        text = text.decode("utf-8", "replace")
        pieces.append(text.replace(" ", "\0 ").split("\0") if plain and "\0" not in text else [text])
    distinct = set(chain.from_iterable(pieces))
    if len(known) > REMEMBERED:
        used = {p: known[p] for p in distinct.intersection(known)}
        known.clear()
        known.update(used)
    new = list(distinct.difference(known))
    del distinct
    known.update(zip(new, encode(new)))
    for own in pieces:
        yield np.frombuffer(b"".join(map(known.__getitem__, own)), np.int32)


def encode_pieces(pieces: list[str], vocab: Vocabulary) -> Iterator[bytes]:
    find = regex.compile(PATTERN).findall
    # Most pieces are one word, of letters after at most one space.
    split = {p: find(p) for p in pieces if not (p[1:].isalpha() and (p[0] == " " or p.isalpha()))}
    words = list(set(pieces).difference(split).union(chain.from_iterable(split.values())))
    ids = dict(zip(words, vocab.encode_words([w.encode() for w in words])))
    return (b"".join(map(ids.__getitem__, split[p])) if p in split else ids[p] for p in pieces)


def encode(texts: Texts, vocab: Vocabulary) -> Iterator[list[int]]:
    """The token ids of each text."""
    return (ids.tolist() for ids in by_piece(texts, vocab.known, partial(encode_pieces, vocab=vocab)))


def decode(ids: list[int], vocab: Vocabulary) -> bytes:
    return b"".join(map(vocab.tokens.__getitem__, ids))


def read_ranks(folder: str, name: str = RANKS_FILE) -> bytes:
    with open(os.path.join(folder, name), "rb") as file:
        return file.read()


def tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids, decoded) for every row: its text's token ids and the bytes they decode to; null counts as empty.

    ``ranks`` is the content of a rank file, a few hundred kilobytes that travel with the tasks.
    """

    def each(ids: list[int], vocab: Vocabulary) -> tuple:
        return ids, decode(ids, vocab)

    return _encoded(docs, ranks, each, "ids array<long>, decoded binary")


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Like :func:`tokens`, but with (n_tokens, ids_sha256, decoded_sha256) in place of the ids and bytes themselves."""

    def each(ids: list[int], vocab: Vocabulary) -> tuple:
        return len(ids), sha256(",".join(map(vocab.names.__getitem__, ids)).encode()).hexdigest(), sha256(decode(ids, vocab)).hexdigest()

    return _encoded(docs, ranks, each, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def _encoded(docs: DataFrame, ranks: bytes, each, columns: str) -> DataFrame:
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(shared.value)
        for batch in batches:
            for texts in slices(batch.column("text"), ENCODED_BYTES):
                rows = [each(ids, vocab) for ids in encode(texts, vocab)]
                ids = batch.column("doc_id").slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, zip(*rows))], ["doc_id", *names])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token count, and digests of its ids and of the bytes they decode to."""
    return token_digests(documents(spark, folder), read_ranks(tokenizers or os.environ["TOKENIZER_DIR"]))
