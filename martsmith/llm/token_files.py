"""Token files for training: compressed ids of which single documents can be read.

A file holds one zstandard frame for each document, with its ids as little-endian unsigned 32-bit
integers and a checksum of the content. A skippable frame with the documents' own ids follows, and
at the end another with the seek table of the public seekable format: each frame's compressed and
original size, the number of frames and a closing magic number. A reader takes the end of the
file, finds the frames it wants, and decompresses nothing else. Any zstandard reader can read all.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martsmith.llm.encoding import Ids, PieceEncoder, ragged, strings
from martsmith.llm.tables import map_batches, read_table, release_memory, stored
from martsmith.llm.words import SPACE
from martsmith.sources.store import new_run_dir

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_HEADER, _FOOTER = struct.Struct("<II"), struct.Struct("<IBI")
_ENTRY = np.dtype([("packed", "<u4"), ("full", "<u4")])
#: Bytes of pieces that the tokenizers library gets as one text.
RUN_BYTES = 1 << 12
#: Stands for a missing document id.
NO_ID = np.iinfo(np.int64).min


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI, also in the form `file:/path` that Hadoop gives."""
    return fs.FileSystem.from_uri("file://" + uri[5:] if uri.startswith("file:/") and uri[6:7] != "/" else uri)


class TokenFileWriter:
    """Writes documents one after another to a URI or local path; the file is complete once closed."""

    def __init__(self, uri: str, level: int = 3):
        store, path = _open(uri)
        store.create_dir(os.path.dirname(path), recursive=True)
        self.out = store.open_output_stream(path, compression=None)
        self.packer = zstandard.ZstdCompressor(level=level, write_checksum=True, write_content_size=True)
        self.sizes: list[tuple[int, int]] = []
        self.documents: list[int] = []
        self.tokens = 0

    def add(self, document: int | None, ids: np.ndarray) -> None:
        data = ids.astype("<u4").tobytes()
        frame = self.packer.compress(data)
        self.out.write(frame)
        self.sizes.append((len(frame), len(data)))
        self.documents.append(NO_ID if document is None else document)
        self.tokens += len(ids)

    def _skippable(self, data: bytes) -> int:
        self.out.write(_HEADER.pack(_SKIPPABLE, len(data)) + data)
        return _HEADER.size + len(data)

    def close(self) -> None:
        self.sizes.append((self._skippable(np.array(self.documents, "<i8").tobytes()), 0))
        self._skippable(np.array(self.sizes, _ENTRY).tobytes() + _FOOTER.pack(len(self.sizes), 0, _SEEKABLE))
        self.out.close()


class TokenFile:
    """Reads documents of a token file by their number in it."""

    def __init__(self, uri: str):
        store, path = _open(uri)
        self.file = store.open_input_file(path)
        size = self.file.size()
        count, _, magic = _FOOTER.unpack(self._read(size - _FOOTER.size, _FOOTER.size))
        if magic != _SEEKABLE:
            raise ValueError(f"{uri} does not end with a seek table")
        table = np.frombuffer(self._read(size - _FOOTER.size - count * _ENTRY.itemsize, count * _ENTRY.itemsize), _ENTRY)
        self.at = np.append(0, np.cumsum(table["packed"].astype(np.int64)))
        self.lengths = table["full"][:-1].astype(np.int64) // 4
        names = self._read(int(self.at[-2]) + _HEADER.size, int(table["packed"][-1]) - _HEADER.size)
        self.documents = np.frombuffer(names, "<i8")
        self.unpacker = zstandard.ZstdDecompressor()

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, k: int) -> np.ndarray:
        """The ids of document `k`; damaged frames raise an error."""
        return np.frombuffer(self.unpacker.decompress(self._read(int(self.at[k]), int(self.at[k + 1] - self.at[k]))), "<u4")

    def close(self) -> None:
        self.file.close()


class LibraryEncoder(PieceEncoder):
    """Encodes texts with a byte-level tokenizer of the tokenizers library, each distinct piece once.

    Most pieces are white space and a word. Put together they make a text that is encoded as they
    are, so the library gets many at once, and the bytes behind each id tell where a piece ends.
    """

    def __init__(self, description: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many tasks as there are cores
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.widths = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        # Each character of a byte-level token stands for one byte; added tokens are plain text.
        self.widths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for k, token in self.tokenizer.get_added_tokens_decoder().items():
            self.widths[k] = len(token.content.encode())
        super().__init__(self._library, gaps=True, text_bytes=1 << 20)

    def _library(self, pieces: list[str]) -> Ids:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for row in found for i in row), np.int64, int(lengths.sum())), lengths

    def _joined(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> Ids:
        """Ids of pieces of white space and a word, encoded as one text if that keeps them apart."""
        text = ragged(data, begin, end - begin).tobytes().decode()
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        reached, wanted = np.cumsum(self.widths[ids]), np.cumsum(end - begin)
        last = np.searchsorted(reached, wanted)
        if last[-1] != len(ids) - 1 or (reached[last] != wanted).any():
            return self._library(strings(data, begin, end))
        return ids, np.diff(last, prepend=-1)

    def encode_spans(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> Ids:
        fits = SPACE[data[begin]] & ~SPACE[data[end - 1]]
        alone, many = np.flatnonzero(~fits), np.flatnonzero(fits)
        runs = np.split(many, np.flatnonzero(np.diff(np.cumsum((end - begin)[many]) // RUN_BYTES)) + 1) if len(many) else []
        found = [self._library(strings(data, begin[alone], end[alone])), *(self._joined(data, begin[r], end[r]) for r in runs)]
        ids, lengths = (np.concatenate(part) for part in zip(*found))
        order = np.argsort(np.append(alone, many))
        return ragged(ids, (np.cumsum(lengths) - lengths)[order], lengths[order]), lengths[order]


@lru_cache(maxsize=1)
def _encoder(description: str) -> LibraryEncoder:
    """The encoder of this Python worker: Spark keeps workers, so later tasks know the pieces of earlier ones."""
    return LibraryEncoder(description)


def _write(description: str, folder: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, path = _encoder(description), f"{folder}/{uuid.uuid4().hex}.tokens.zst"
        release_memory()  # what reading the description took
        out = None
        for batch in batches:
            documents = batch.column(0).to_pylist()
            for first, ids, starts in encoder(batch.column(1)):
                out = out or TokenFileWriter(path)
                for k in range(len(starts) - 1):
                    out.add(documents[first + k], np.append(ids[starts[k] : starts[k + 1]], end))
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [path], "documents": [len(out.documents)], "tokens": [out.tokens]})

    return run


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end: int = 0,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the token ids of all rows of `docs` as token files in `folder`, in ascending order of their id.

    `folder` is a URI or path that all executors share, `tokenizer` the path of a byte-level
    tokenizer, and `end` an id put after each document. Returns one row for each file: `part` (its
    place in the order), `path`, `documents`, `tokens`, and `start`, the tokens before it.

    Null ids come first and null texts count as empty; rows with equal ids are all written. An
    empty table gives no file. Files are named afresh by each attempt of a task, and only those of
    finished tasks are listed, so lost executors do no harm.
    """
    with open(tokenizer, encoding="utf-8") as f:
        description = f.read()
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    files = stored(map_batches(rows, _write(description, folder, end), "part long, path string, documents long, tokens long"), "token-files")
    # One row for each file, so one task orders them all.
    return files.withColumn("start", F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens"))


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(*(c.to_pylist() for c in batch.columns)):
            file = TokenFile(path)
            starts = start + np.cumsum(file.lengths) - file.lengths
            sums = np.fromiter((zlib.crc32(file[k].tobytes()) for k in range(len(file))), np.int64, len(file))
            yield pa.RecordBatch.from_arrays([
                pa.array(file.documents, mask=file.documents == NO_ID), pa.array(starts), pa.array(file.lengths), pa.array(sums)],
                ["id", "start", "n_tokens", "ids_crc32"])
            file.close()


def read_summary(files: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """`(id, start, n_tokens, ids_crc32)` of every document in token files, read from the files themselves."""
    listed = files.select("path", "start")
    return map_batches(listed.repartition(max(1, listed.count()), "path"), _summarise,
                       "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_column)


def byte_tokenizer() -> str:
    """Path of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and describe each one as read back."""
    docs = read_table(spark, root, "documents")
    return read_summary(write_tokens(docs, byte_tokenizer(), new_run_dir(spark, "tokens")))
