"""Token ids of documents as binary files from which single documents can be read.

Each document's ids are compressed on their own, with a Zstandard dictionary that all files share,
so that short documents compress well and none needs its neighbours.  A file consists of

* a header: ``TOKENIDS``, the bytes per id, and the SHA-256 of the dictionary,
* one frame per document, in ascending order of document id,
* the index: end of each frame and number of ids of each document, as unsigned 64-bit integers,
* a footer: start of the index and number of documents.

All numbers are little-endian.  The dictionary lies beside the files under the name of its hash.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlens.llm.text import IS_SPACE, drawn, slices, utf8, written
from txnlens.llm.warc import open_store
from txnlens.sources import storage

MAGIC = b"TOKENIDS"
HEADER = struct.Struct("<8sB32s")
FOOTER = struct.Struct("<QQ")
LEVEL = 3
DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCUMENTS = 2000   # the dictionary is trained on this many documents at most,
SAMPLE_BYTES = 8 << 10    # with this much of each
READ_ROWS = 2000
CACHED_PIECES = 200_000

WORD = np.zeros(256, dtype=bool)  # ASCII letters and digits
WORD[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
MAYBE_SPACE = np.zeros(256, dtype=bool)  # first and later bytes of characters that may be white space
MAYBE_SPACE[[*range(0x80, 0xC0), 0xC2, 0xE1, 0xE2, 0xE3]] = True


class ByteTokenizer:
    """Ids of whole texts from a byte-level tokenizer that splits at its usual pattern.

    The pattern never joins some neighbours, such as a letter and a comma.  Texts are cut there;
    each distinct piece is tokenised once and its ids are looked up from then on.  Texts with
    special tokens, and all texts of other tokenizers, are tokenised whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        split = self.tokenizer.pre_tokenizer
        self.cuttable = self.tokenizer.normalizer is None and type(split).__name__ == "ByteLevel" \
            and split.use_regex and not split.add_prefix_space
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[bytes]) -> None:
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        new, model = [p for p in pieces if p not in self.known], self.tokenizer.model
        for p in new:
            if p.isascii() and p[p[:1] == b" ":].isalpha():  # the model's letter for a space is a G with a dot
                self.known[p] = np.array([t.id for t in model.tokenize(p.decode().replace(" ", "\u0120"))], np.uint32).tobytes()
        new = [p for p in new if p not in self.known]
        self.known.update(zip(new, self._ids([p.decode() for p in new])))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one after another, and the n + 1 offsets of the texts."""
        data, offsets = utf8(column)
        whole = data.tobytes()
        if not self.cuttable or any(s in whole for s in self.special):
            ids = self._ids(column.fill_null("").to_pylist())
            return np.frombuffer(b"".join(ids), np.uint32), np.cumsum([0] + [len(x) // 4 for x in ids])
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        bounds = np.append(np.flatnonzero(self._cuts(data, offsets)), len(data))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                       [None, pa.py_buffer(bounds), pa.py_buffer(whole)]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        self._learn(distinct)
        ids = [self.known[p] for p in distinct]
        length = np.array([len(x) for x in ids]) // 4
        piece, first = pieces.indices.to_numpy(), np.cumsum(length) - length
        ends = np.cumsum(length[piece])  # place of each piece's ids among all, then in the joined distinct ones
        place = np.arange(ends[-1]) + np.repeat(first[piece] + length[piece] - ends, length[piece])
        return np.frombuffer(b"".join(ids), np.uint32)[place], np.append(0, ends)[np.searchsorted(bounds, offsets)]

    @staticmethod
    def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bytes before which the pattern always splits: not all such places, but most."""
        space, word = IS_SPACE[data], WORD[data]
        plain = (data < 128) & ~space
        cut = np.zeros(len(data), bool)
        # A word or mark ends before white space, a word also before a mark, a line break before either.
        cut[1:] = (plain[:-1] & space[1:]) | (word[:-1] & plain[1:] & ~word[1:]) | (space[:-1] & (data[:-1] != 32) & plain[1:])
        # The last white space before a word or mark stands alone or, a space, belongs to it.
        ends = offsets[1:][offsets[1:] > 0] - 1
        starts_word = plain | ((data >= 128) & ~MAYBE_SPACE[data])
        before = np.append(starts_word[1:], False)
        before[ends] = False
        cut |= space & before
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        return cut


def encoded(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``(doc_id, ids, n_tokens)``: the ids of each whole text and ``end_id``, two or four bytes each."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(tokenizer_path)
        kind = np.dtype("<u2" if max(tokenizer.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        for batch in slices(batches, max_bytes=2 << 20):
            flat, offsets = tokenizer.encode(batch.column("text"))
            flat = np.insert(flat, offsets[1:], end_id).astype(kind)
            offsets = offsets + np.arange(len(offsets))
            ids = pa.Array.from_buffers(pa.large_binary(), batch.num_rows,
                                        [None, pa.py_buffer(offsets * kind.itemsize), pa.py_buffer(flat)])
            yield pa.record_batch([batch.column("doc_id"), ids.cast(pa.binary()), pa.array(np.diff(offsets))],
                                  ["doc_id", "ids", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, "doc_id long, ids binary, n_tokens long")


def train_dictionary(tokens: DataFrame) -> bytes:
    """A compression dictionary from a bounded sample of the documents, drawn by hash."""
    sample = drawn(tokens, SAMPLE_DOCUMENTS, "doc_id", "n_tokens").select(F.substring("ids", 1, SAMPLE_BYTES)).collect()
    samples = sorted(bytes(r[0]) for r in sample)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few ids to learn from: they are the dictionary themselves
        return b"".join(samples)[-DICTIONARY_BYTES:].ljust(8, b"\0")


def dictionary_path(folder: str, digest: bytes) -> str:
    return f"{folder}/{digest.hex()}.dictionary"


class Writer:
    """Writes one file document by document."""

    def __init__(self, folder: str, dictionary: bytes, id_bytes: int):
        self.uri = f"{folder}/{uuid.uuid4().hex}.ids"
        store, path = open_store(self.uri)
        self.file = store.open_output_stream(path, compression=None)
        self.packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
        self.ends, self.counts = [], []
        self.end = self.file.write(HEADER.pack(MAGIC, id_bytes, hashlib.sha256(dictionary).digest()))

    def add(self, ids: bytes, count: int) -> None:
        self.end += self.file.write(self.packer.compress(ids))
        self.ends.append(self.end)
        self.counts.append(count)

    def close(self) -> None:
        self.file.write(np.array(self.ends, "<u8").tobytes() + np.array(self.counts, "<u8").tobytes())
        self.file.write(FOOTER.pack(self.end, len(self.ends)))
        self.file.close()


class Reader:
    """Reads any document of one file by its position."""

    def __init__(self, uri: str):
        store, path = open_store(uri)
        self.file = store.open_input_file(path)
        magic, self.id_bytes, digest = HEADER.unpack(self.file.read_at(HEADER.size, 0))
        if magic != MAGIC:
            raise ValueError(f"{uri} holds no token ids")
        store, path = open_store(dictionary_path(uri.rpartition("/")[0], digest))
        with store.open_input_stream(path, compression=None) as f:
            dictionary = f.read()
        if hashlib.sha256(dictionary).digest() != digest:
            raise ValueError(f"{uri} was written with another dictionary")
        self.unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        index, n = FOOTER.unpack(self.file.read_at(FOOTER.size, self.file.size() - FOOTER.size))
        table = np.frombuffer(self.file.read_at(16 * n, index), "<u8").astype(np.int64)
        self.starts, self.counts = np.append(HEADER.size, table[:n]), table[n:]
        self.first = np.append(0, np.cumsum(self.counts))  # ids before each document

    def __getitem__(self, position: int) -> np.ndarray:
        start, end = self.starts[position:position + 2].tolist()
        data = self.unpacker.decompress(self.file.read_at(end - start, start))
        return np.frombuffer(data, f"<u{self.id_bytes}")


def write(documents: DataFrame, tokenizer_path: str, end_id: int = 0, folder: str | None = None) -> DataFrame:
    """Write the ids of ``documents`` (doc_id, text) below ``folder``; returns the stored index.

    The index ``(doc_id, file, position, file_start)`` tells where each document lies and how many
    ids come before its file.  The folder, by default one in the shared work folder, must be
    reachable from all executors.  A null text is an empty one; rows without doc_id come first
    and rows that share one follow each other; other columns are ignored.  A task that is run again writes
    a new file, and the index only names those of the run that succeeded.
    """
    spark = documents.sparkSession
    folder = folder or storage.new_folder(spark, "token-files")
    tokens = written(encoded(documents, tokenizer_path, end_id), "token-ids")
    dictionary = train_dictionary(tokens)
    store, path = open_store(dictionary_path(folder, hashlib.sha256(dictionary).digest()))
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(path, compression=None) as f:
        f.write(dictionary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in slices(batches, "ids"):
            first = len(out.ends) if out else 0
            for ids, n in zip(batch.column("ids"), batch.column("n_tokens").to_pylist()):
                ids = ids.as_py()
                out = out or Writer(folder, dictionary, len(ids) // n)
                out.add(ids, n)
            yield pa.record_batch([batch.column("doc_id"), pa.array([out.uri] * batch.num_rows),
                                   pa.array(np.arange(first, len(out.ends))), batch.column("part"), batch.column("n_tokens")],
                                  ["doc_id", "file", "position", "part", "n_tokens"])
        if out:
            out.close()

    # The hash spreads rows that share a doc_id, or have none, over several files.
    ordered = tokens.withColumn("_hash", F.xxhash64("ids")).repartitionByRange("doc_id", "_hash") \
        .sortWithinPartitions("doc_id", "_hash", "ids").select("doc_id", "ids", "n_tokens", F.spark_partition_id().alias("part"))
    index = written(ordered.mapInArrow(run, "doc_id long, file string, position long, part int, n_tokens long"), "token-index")
    # One row per file: few enough for one task and for a broadcast.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("n")) \
        .select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
    return index.select("doc_id", "file", "position").join(F.broadcast(files), "file") \
        .select("doc_id", "file", "position", "file_start")


def _stored(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """``(doc_id, start, ids)`` of the documents that rows of the index name."""
    uri = file = None
    for batch in batches:
        for doc_id, name, position, file_start in zip(*(c.to_pylist() for c in batch.columns)):
            if name != uri:
                uri, file = name, Reader(name)
            yield doc_id, file_start + int(file.first[position]), file[position]


def _by_place(index: DataFrame) -> DataFrame:
    part = F.floor(F.col("position") / READ_ROWS)
    return index.select("doc_id", "file", "position", "file_start").repartition("file", part) \
        .sortWithinPartitions("file", "position")


def read(index: DataFrame) -> DataFrame:
    """Read the documents that ``index`` (or any rows of it) names from their files.

    Returns ``(doc_id, start, n_tokens, ids)``; ``start`` is the number of ids of all documents before.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for doc_id, start, ids in _stored(batches):
            rows.append((doc_id, start, len(ids), ids.astype(np.int64)))
            held += len(ids)
            if held > 1 << 20:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema)
                rows, held = [], 0
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema)

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int64()))])
    return _by_place(index).mapInArrow(run, "doc_id long, start long, n_tokens long, ids array<long>")


def digest(index: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of the documents as they lie in the files.

    The checksum is that of the ids as unsigned 32-bit integers.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for doc_id, start, ids in _stored(batches))
        while rows := list(itertools.islice(found, READ_ROWS)):
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _by_place(index).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
