"""Token ids in binary files from which single documents can be read.

A file is a series of independent zstandard frames.  The first ones hold token ids as little-endian
unsigned 32-bit integers, the last one the documents' ids and token counts.  A seek table ends the
file, in the public seekable format of zstandard: a skippable frame with each frame's compressed and
plain size and the low 32 bits of the XXH64 of its plain bytes.  Any zstandard tool can decompress the file.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridwarp.session import scratch_table_path, ship_package

from .bpe import ENCODED_BYTES, by_piece, encode_pieces
from .common import Texts, documents, saved, slices

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
FRAME_TOKENS = 1 << 18
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1


class TokenWriter:
    """Builds one file's bytes from documents in their order."""

    def __init__(self) -> None:
        self.frames: list[bytes] = []
        self.table: list[tuple[int, int, int]] = []
        self.waiting: list[np.ndarray] = []
        self.ids: list[int] = []
        self.counts: list[int] = []
        self.pending = 0

    def _frame(self, plain: bytes) -> None:
        self.frames.append(zstandard.ZstdCompressor(level=1).compress(plain))
        self.table.append((len(self.frames[-1]), len(plain), xxh64_intdigest(plain) & 0xFFFFFFFF))

    def _flush(self, least: int) -> None:
        if self.pending >= least:
            ids = np.concatenate(self.waiting)
            whole = len(ids) if least == 1 else len(ids) // FRAME_TOKENS * FRAME_TOKENS
            for at in range(0, whole, FRAME_TOKENS):
                self._frame(ids[at : min(at + FRAME_TOKENS, whole)].tobytes())
            self.waiting, self.pending = [ids[whole:]], len(ids) - whole

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.ids.append(-1 if doc_id is None else doc_id)
        self.counts.append(len(ids))
        self.waiting.append(ids.astype("<u4"))
        self.pending += len(ids)
        self._flush(FRAME_TOKENS)

    def finish(self) -> bytes:
        self._flush(1)
        self._frame(np.array([self.ids, self.counts], "<i8").tobytes())
        table = np.array(self.table, "<u4").tobytes()
        footer = len(self.table).to_bytes(4, "little") + b"\x80" + SEEKABLE.to_bytes(4, "little")
        return b"".join([*self.frames, SKIPPABLE.to_bytes(4, "little"), (len(table) + 9).to_bytes(4, "little"), table, footer])


class TokenReader:
    """Reads documents from one file; only the frames that hold them are fetched and decompressed."""

    def __init__(self, file) -> None:
        self.file, size = file, file.size()
        count, flags, magic = np.frombuffer(self._read(size - 9, 9), np.dtype([("n", "<u4"), ("f", "u1"), ("m", "<u4")]))[0]
        if magic != SEEKABLE or not flags & 0x80:
            raise ValueError("no seek table with checksums at the end of the file")
        self.table = np.frombuffer(self._read(size - 9 - 12 * int(count), 12 * int(count)), "<u4").reshape(-1, 3).astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.table[:, 0])])
        self.tokens = np.concatenate([[0], np.cumsum(self.table[:-1, 1] // 4)])
        self.doc_ids, self.counts = np.frombuffer(self.frame(len(self.table) - 1), "<i8").reshape(2, -1)
        self.offsets = np.concatenate([[0], np.cumsum(self.counts)])
        self.cached: tuple[int, np.ndarray] = (-1, np.zeros(0, "<u4"))

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def frame(self, k: int) -> bytes:
        size, plain_size, check = self.table[k].tolist()
        plain = zstandard.ZstdDecompressor().decompress(self._read(int(self.starts[k]), size), max_output_size=plain_size)
        if xxh64_intdigest(plain) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {k} is damaged")
        return plain

    def document(self, k: int) -> np.ndarray:
        """The token ids of the file's k-th document."""
        a, b = int(self.offsets[k]), int(self.offsets[k + 1])
        parts = []
        for n in range(int(np.searchsorted(self.tokens, a, "right")) - 1, int(np.searchsorted(self.tokens, b, "left"))):
            if self.cached[0] != n:
                self.cached = n, np.frombuffer(self.frame(n), "<u4")
            first = int(self.tokens[n])
            parts.append(self.cached[1][max(a - first, 0) : b - first])
        return np.concatenate(parts) if parts else np.zeros(0, "<u4")


#: Byte-level vocabularies write each byte as a character: these bytes as themselves, the others as the characters from 256 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
LETTERS = {b: chr(256 + k) for k, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))} | {b: chr(b) for b in PRINTABLE}


class PieceEncoder:
    """Encodes pieces of text by the tokenizers library, given the content of a tokenizer file.

    For byte-level tokenizers, the library's model gets each distinct word once.  That takes half the
    time of its whole-text calls, which track every character's place in the text.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        known = json.loads(definition)
        split = known.get("pre_tokenizer") or {}
        self.cuttable = known.get("normalizer") is None and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        if self.cuttable:
            self.model._resize_cache(0)  # no word comes twice

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word, as 32-bit integers in a byte string."""
        tokenize = self.model.tokenize
        return [array("i", [t.id for t in tokenize(w.decode("latin-1").translate(LETTERS))]).tobytes() for w in words]

    def encode_texts(self, texts: list[str]) -> Iterator[bytes]:
        """Like :meth:`encode_words`, by the whole tokenizer."""
        for at in range(0, len(texts), 20_000):
            for out in self.tokenizer.encode_batch_fast(texts[at : at + 20_000], add_special_tokens=False):
                yield array("i", out.ids).tobytes()

    def __call__(self, pieces: list[str]) -> Iterator[bytes]:
        """Like :meth:`encode_texts`, for byte-level tokenizers.

        Libraries know different versions of Unicode and might split words differently, so pieces with
        characters whose class has changed since an early version go through the whole tokenizer.
        """
        old, now = unicodedata.ucd_3_2_0.category, unicodedata.category
        changed = {c for c in set().union(*pieces) if old(c)[0] != now(c)[0]}
        if not changed:
            return encode_pieces(pieces, self)
        plain = [changed.isdisjoint(p) for p in pieces]
        quick = encode_pieces(list(compress(pieces, plain)), self)
        whole = self.encode_texts([p for p, ok in zip(pieces, plain) if not ok])
        return (next(quick if ok else whole) for ok in plain)


@lru_cache(maxsize=1)
def piece_encoder(definition: str) -> PieceEncoder:
    return PieceEncoder(definition)


def encode(texts: Texts, definition: str) -> Iterator[np.ndarray]:
    """Token ids by the tokenizers library.  A byte-level tokenizer sees each distinct piece of text once."""
    encoder = piece_encoder(definition)
    if encoder.cuttable:
        return by_piece(texts, encoder.known, encoder)
    return (np.frombuffer(ids, np.int32) for ids in encoder.encode_texts([t.decode("utf-8", "replace") for t in texts.raw()]))


def write_tokens(docs: DataFrame, folder: str, definition: str, end_id: int = END_ID) -> DataFrame:
    """Encode all documents into files in ``folder``, in ascending doc_id order over the files' numbers.

    ``definition`` is the content of a tokenizers file.  Returns one row per file: (file, path,
    n_documents, start), where ``start`` counts the tokens in the files before it.  A repeated task
    writes a file of its own, and only the finished one is listed.  Null texts count as empty; rows
    without a doc_id come first, under the id -1.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, total = TokenWriter(), 0
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for texts in slices(batch.column("text"), ENCODED_BYTES):
                for k, tokens in enumerate(encode(texts, shared.value), texts.first):
                    writer.add(ids[k], np.append(tokens, end_id))
                    total += len(tokens) + 1
        if writer.ids:
            task = TaskContext.get()
            path = f"{folder.rstrip('/')}/tokens-{task.partitionId():06d}-{task.taskAttemptId()}.zst"
            store, name = fs.FileSystem.from_uri(path)
            with store.open_output_stream(name, compression=None) as out:
                out.write(writer.finish())
            yield pa.RecordBatch.from_pylist([{"file": task.partitionId(), "path": path, "n_documents": len(writer.ids), "n_tokens": total}])

    store, name = fs.FileSystem.from_uri(folder)
    store.create_dir(name)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    files = saved(ordered.mapInArrow(run, "file long, path string, n_documents long, n_tokens long"), "token-files")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", "path", "n_documents", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))


def read_tokens(files: DataFrame) -> DataFrame:
    """Every document in the files: (doc_id, start, n_tokens, ids_crc32), where ``start`` counts all tokens before it."""
    ship_package(files.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    reader = TokenReader(file)
                    checks = [crc32(reader.document(k).tobytes()) for k in range(len(reader.counts))]
                columns = (reader.doc_ids, reader.offsets[:-1] + start, reader.counts, np.array(checks, np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("path", "start").repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents written to token files in the shared checkpoint folder, and read back from them."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    return read_tokens(write_tokens(documents(spark, folder), scratch_table_path(spark, "tokens"), definition))
