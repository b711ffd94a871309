"""Token ids of texts by a ``tokenizers`` vocabulary file, and their packed binary store.

Ids are stored in as few bits as the vocabulary needs. One shard file covers one run of ascending
document ids::

    magic "IDPACK01"
    blocks      packed ids, ``block_ids`` per block, each block starting on a whole byte
    offsets     uint64 start of every block, and the end of the last
    documents   int64 id, uint8 1 where the id is missing, int64 number of ids
    footer      ten uint64: bits, block_ids, ids, documents, offset of ``offsets``, magic again

A reader can unpack any run of ids from the blocks that hold it, without reading the rest.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoseq.session import new_output_dir

MAGIC = b"IDPACK01"
FOOTER = struct.Struct("<5Q8s")
BLOCK_IDS = 1 << 16
#: White space by Unicode. A byte-level splitter always cuts where it follows other text, and after a
#: word of these letters where white space or one of these marks follows.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PIECES = re.compile(f"[{SPACE}]*[{LETTERS}]+(?=[{SPACE}.,;:!?*#$%&|]|\\Z)|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Pieces that a worker remembers. Once it has met four times as many others it starts over, as the
#: texts may have changed; neither changes any result.
KNOWN_PIECES = 500_000


class PieceEncoder:
    """Encodes texts piece by piece (white space and the word after it) and remembers pieces.

    Equal to encoding whole texts without added special tokens, as the byte-level splitter cuts at
    every end of a piece; special strings stay inside one piece, so the library treats them as it
    does by default.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        self.passed = 0

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        pieces, known = PIECES.findall(text), self.known
        new = [p for p in set(pieces) if p not in known]
        if not new:
            return b"".join([known[p] for p in pieces])
        full = len(known) >= KNOWN_PIECES
        for p, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            known[p] = np.array(e.ids, "<u4").tobytes()
        out = b"".join([known[p] for p in pieces])
        if full:
            self.passed += len(new)
            for p in new:
                del known[p]
            if self.passed > 4 * KNOWN_PIECES:
                known.clear()
                self.passed = 0
        return out


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """This worker's encoder for a vocabulary file, kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


def count_tokens(text, tokenizer_path: str):
    """A column with the number of token ids of each whole text (NULL counts as empty)."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = encoder(tokenizer_path).encode
        return pd.Series([len(encode(t)) // 4 if t else 0 for t in texts], dtype="int64")

    return count.asNondeterministic()(text)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Unsigned ids as ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(spread[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids of a packed block."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", n).astype("<u4")
    flat = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    full = np.zeros((n, 32), np.uint8)
    full[:, :bits] = flat
    return np.packbits(full, axis=1, bitorder="little").view("<u4").ravel()


class ShardWriter:
    def __init__(self, out, bits: int, block_ids: int = BLOCK_IDS):
        self.out, self.bits, self.block_ids = out, bits, block_ids
        self.offsets, self.at, self.ids, self.waiting = [len(MAGIC)], len(MAGIC), 0, bytearray()
        self.keys: list[int | None] = []
        self.lengths: list[int] = []
        out.write(MAGIC)

    def add(self, key: int | None, ids: bytes) -> None:
        """Append one document, its ids given as little-endian unsigned 32-bit integers."""
        self.keys.append(key)
        self.lengths.append(len(ids) // 4)
        self.ids += len(ids) // 4
        self.waiting += ids
        size = 4 * self.block_ids
        whole = len(self.waiting) // size * size
        for i in range(0, whole, size):
            self._block(bytes(self.waiting[i:i + size]))
        del self.waiting[:whole]

    def _block(self, ids: bytes) -> None:
        data = pack(np.frombuffer(ids, "<u4"), self.bits)
        self.out.write(data)
        self.at += len(data)
        self.offsets.append(self.at)

    def finish(self) -> None:
        if self.waiting:
            self._block(bytes(self.waiting))
        missing = [k is None for k in self.keys]
        self.out.write(np.array(self.offsets, "<u8").tobytes())
        self.out.write(np.array([k or 0 for k in self.keys], "<i8").tobytes())
        self.out.write(np.array(missing, np.uint8).tobytes())
        self.out.write(np.array(self.lengths, "<i8").tobytes())
        self.out.write(FOOTER.pack(self.bits, self.block_ids, self.ids, len(self.keys), self.at, MAGIC))


class ShardReader:
    """Random access to a shard file by position of an id."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        source.seek(size - FOOTER.size)
        self.bits, self.block_ids, self.ids, n, at, magic = FOOTER.unpack(source.read(FOOTER.size))
        if magic != MAGIC:
            raise ValueError("not a packed id file")
        source.seek(at)
        index = source.read(size - FOOTER.size - at)
        blocks = -(-self.ids // self.block_ids) + 1
        self.offsets = np.frombuffer(index, "<u8", blocks)
        self.keys = np.frombuffer(index, "<i8", n, 8 * blocks)
        self.missing = np.frombuffer(index, np.uint8, n, 8 * (blocks + n)).astype(bool)
        self.lengths = np.frombuffer(index, "<i8", n, 8 * (blocks + n) + n)
        self.block_at, self.block = -1, np.empty(0, "<u4")

    def _load(self, k: int) -> np.ndarray:
        if k != self.block_at:
            self.source.seek(int(self.offsets[k]))
            data = self.source.read(int(self.offsets[k + 1] - self.offsets[k]))
            self.block = unpack(data, self.bits, min(self.block_ids, self.ids - k * self.block_ids))
            self.block_at = k
        return self.block

    def read(self, start: int, n: int) -> Iterator[np.ndarray]:
        """The ids from position ``start``, in parts of at most one block."""
        while n > 0:
            k, i = divmod(start, self.block_ids)
            part = self._load(k)[i:i + n]
            yield part
            start, n = start + len(part), n - len(part)


def write_token_store(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int | None = None, *,
                      id_col: str = "doc_id", text_col: str = "text", id_bits: int | None = None) -> list[tuple]:
    """Encode every text and write shard files to ``folder``, in ascending order of the document id.

    Documents are range-partitioned by id, so shards follow each other in id order and no task
    depends on another. A task writes to a file name of its own attempt and only successful
    attempts are returned, so lost executors and repeated attempts leave no trace in the result.
    NULL ids come first, NULL texts count as empty, rows with the same id are ordered by text, and
    other columns are ignored. Returns one (file, ids, documents) per shard, in order: like the
    file list of any Spark writer, it has one entry per task.
    """
    from tokenizers import Tokenizer

    if id_bits is None:
        vocabulary = Tokenizer.from_file(tokenizer_path)
        id_bits = max(vocabulary.get_vocab_size(with_added_tokens=True) - 1, end_id or 0, 1).bit_length()
    rows = docs.select(F.col(id_col).cast("long").alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.repartitionByRange("key", F.length("text")).sortWithinPartitions("key", "text")
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, out = encoder(tokenizer_path).encode, TaskContext.get().partitionId(), None
        for batch in batches:
            if batch.num_rows and out is None:
                store, base = pyarrow.fs.FileSystem.from_uri(folder)
                store.create_dir(base, recursive=True)
                name = f"ids-{shard:06d}-{uuid.uuid4().hex}.bin"
                out = store.open_output_stream(f"{base}/{name}")
                writer = ShardWriter(out, id_bits)
            for key, text in zip(batch.column("key"), batch.column("text")):
                writer.add(key.as_py(), encode(text.as_py()) + end)
        if out is not None:
            writer.finish()
            out.close()
            yield pa.RecordBatch.from_pydict(
                {"shard": [shard], "file": [name], "ids": [writer.ids], "docs": [len(writer.keys)]})

    written = rows.mapInArrow(write, "shard long, file string, ids long, docs long").collect()
    return [(r.file, r.ids, r.docs) for r in sorted(written, key=lambda r: r.shard)]


def read_token_store(spark: SparkSession, folder: str, shards: list[tuple]) -> DataFrame:
    """Read shard files back: per document its id, start (ids of all documents before it), number of
    ids and their CRC-32 as little-endian unsigned 32-bit integers. One task reads one shard."""
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not shards:
        return spark.createDataFrame([], schema)
    starts = np.concatenate([[0], np.cumsum([s[1] for s in shards])])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = pyarrow.fs.FileSystem.from_uri(folder)
        for k in (int(k) for batch in batches for k in batch["id"]):
            with store.open_input_file(f"{base}/{shards[k][0]}") as source:
                shard = ShardReader(source)
                begin = np.concatenate([[0], np.cumsum(shard.lengths)])
                sums = []
                for at, n in zip(begin.tolist(), shard.lengths.tolist()):
                    crc = 0
                    for part in shard.read(at, n):
                        crc = zlib.crc32(part.tobytes(), crc)
                    sums.append(crc)
                keys = pd.Series(shard.keys.astype("int64"), dtype="Int64").mask(shard.missing)
                yield pd.DataFrame({"doc_id": keys, "start": begin[:-1] + starts[k], "n_tokens": shard.lengths,
                                    "ids_crc32": np.array(sums, "int64")})

    return spark.range(0, len(shards), 1, len(shards)).mapInPandas(read, schema)


def token_store_digest(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Write a token store under the shared folder and list its documents as read back from it."""
    folder = new_output_dir(docs.sparkSession, "token-ids")
    return read_token_store(docs.sparkSession, folder, write_token_store(docs, folder, tokenizer_path, end_id))
