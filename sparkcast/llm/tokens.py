"""Token ids of documents in binary files of compressed byte planes.

A file holds blocks and, at its end, an index of them. A block is an array of fixed-size
numbers (token ids as 4 bytes, or the id and length of documents as 8 bytes each), transposed
so that the first bytes of all numbers come first, then the second bytes, and so on; each of
these planes is compressed by zstandard on its own. High planes are nearly constant and
shrink to nothing.

    file   = block planes ... | index (JSON, zstandard) | index length (8 bytes) | b"PLANES01"
    index  = [[kind, numbers, offset, [length of each plane]], ...]
"""

from __future__ import annotations

import json
import os
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sparkcast.llm.storage import create, open_file
from sparkcast.llm.words import table
from sparkcast.session import new_subdir, settle, ship_package

MAGIC = b"PLANES01"
#: Stands for a missing document id; it sorts first, as null does.
NO_ID = -(1 << 63)
MARKS = string.punctuation.encode()


@dataclass(frozen=True)
class TokenSettings:
    """``end_id`` follows each document. ``block_ids``: numbers in a block. ``level``: of zstandard.
    ``words_apart``: the tokenizer ignores case, drops white space, and parts words only between
    letters and other characters, so each distinct word is encoded once and remembered,
    ``most_words`` of them at a time."""

    end_id: int = 1
    block_ids: int = 1 << 16
    level: int = 3
    words_apart: bool = False
    most_words: int = 800_000


class PlaneWriter:
    """Writes arrays as blocks of byte planes, then the index."""

    def __init__(self, stream, level: int):
        import zstandard

        self.stream, self.at, self.index = stream, 0, []
        self.pack = zstandard.ZstdCompressor(level=level).compress

    def put(self, kind: str, numbers: np.ndarray) -> None:
        planes = numbers.view(np.uint8).reshape(len(numbers), -1).T
        packed = [self.pack(np.ascontiguousarray(p).tobytes()) for p in planes]
        self.index.append([kind, len(numbers), self.at, [len(p) for p in packed]])
        for p in packed:
            self.stream.write(p)
            self.at += len(p)

    def close(self) -> None:
        packed = self.pack(json.dumps(self.index).encode())
        self.stream.write(packed + len(packed).to_bytes(8, "little") + MAGIC)
        self.stream.close()


class PlaneReader:
    """Reads back any block of a file."""

    def __init__(self, stream):
        import zstandard

        self.stream, self.unpack = stream, zstandard.ZstdDecompressor().decompress
        end = stream.size()
        tail = stream.read_at(16, end - 16)
        if tail[8:] != MAGIC:
            raise ValueError("not a file of byte planes, or cut off")
        size = int.from_bytes(tail[:8], "little")
        self.index = json.loads(self.unpack(stream.read_at(size, end - 16 - size)))

    def blocks(self, kind: str, dtype: str) -> Iterator[np.ndarray]:
        for name, _, at, lengths in self.index:
            if name == kind:
                planes = []
                for size in lengths:
                    planes.append(np.frombuffer(self.unpack(self.stream.read_at(size, at)), np.uint8))
                    at += size
                yield np.ascontiguousarray(np.stack(planes).T).reshape(-1).view(dtype)


class Encoder:
    """Encodes texts (UTF-8 bytes) to ids (little-endian, 4 bytes each)."""

    def __init__(self, tokenizer_json: str, st: TokenSettings):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        self.tokenizer, self.st, self.known = Tokenizer.from_str(tokenizer_json), st, {}
        self.model = self.tokenizer.model

    def encode(self, text: bytes) -> bytes:
        if not self.st.words_apart:
            ids = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes()
        words = text.split()
        found = list(map(self.known.get, words))
        if None in found:
            if len(self.known) > self.st.most_words:
                self.known.clear()
            self.learn({w for w in words if w not in self.known})
            found = list(map(self.known.__getitem__, words))
        return b"".join(found)

    def learn(self, words: set[bytes]) -> None:
        """Encode words. Marks that end a word are looked up by themselves, and plain letters need
        only the tokenizer's model, since its earlier steps leave them whole."""
        known, parts, rest = self.known, {}, set()
        for w in words:
            stem = w.rstrip(MARKS)
            if stem.isalpha():
                tail, stem = w[len(stem):], stem.lower()
                parts[w] = stem, tail
                if stem not in known:
                    ids = [token.id for token in self.model.tokenize(stem.decode())]
                    known[stem] = pack(f"<{len(ids)}I", *ids)
                if tail and tail not in known:
                    rest.add(tail)
            else:
                rest.add(w)
        if rest:
            new = list(rest)
            texts = [w.decode("utf-8", "replace") for w in new]
            got = self.tokenizer.encode_batch([texts], is_pretokenized=True, add_special_tokens=False)[0]
            ids = np.array(got.ids, "<u4").tobytes()
            ends = 4 * np.searchsorted(np.array(got.word_ids, np.int64), np.arange(len(new)), side="right")
            begin = 0
            for w, end in zip(new, ends.tolist()):
                known[w] = ids[begin:end]
                begin = end
        for w, (stem, tail) in parts.items():
            known[w] = known[stem] + known[tail] if tail else known[stem]


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str, st: TokenSettings) -> Encoder:
    """The encoder of this Python worker; its remembered words serve all of the worker's tasks."""
    return Encoder(tokenizer_json, st)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, settings: TokenSettings | None = None) -> DataFrame:
    """Write the ids of all documents in ascending ``doc_id`` order; returns the list of files.

    ``docs`` needs ``doc_id, text``. A null or empty text is its end id alone; a null id sorts
    first; rows that repeat an id are written each. An empty table gives no files. The result
    has one row per file, ``part, path, n_docs, n_ids``, in the order of ``part``; it names
    only files that are complete. The tokenizer's file is read here and sent to the tasks.
    """
    st = settings or TokenSettings()
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())

    def run(batches):
        encoder, out, path = None, None, None
        ids, waiting, rows, n_docs, n_ids = [], 0, [], 0, 0
        end = st.end_id.to_bytes(4, "little")

        def flush(last: bool) -> None:
            nonlocal ids, waiting, rows
            data = np.frombuffer(b"".join(ids), "<u4")
            full = len(data) if last else len(data) - len(data) % st.block_ids
            for i in range(0, full, st.block_ids):
                out.put("ids", data[i:min(i + st.block_ids, full)])
            ids = [data[full:].tobytes()]
            waiting = len(data) - full
            if rows and (last or len(rows) >= st.block_ids):
                out.put("documents", np.array(rows, "<i8"))
                rows = []

        for b in batches:
            for doc, text in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist()):
                if out is None:
                    encoder = encoder_of(vocabulary.value, st)
                    path, stream = create(folder, f"part-{TaskContext.get().partitionId():06d}", ".ids")
                    out = PlaneWriter(stream, st.level)
                got = encoder.encode(text or b"") + end
                ids.append(got)
                rows.append((doc, len(got) // 4))
                waiting += len(got) // 4
                n_docs, n_ids = n_docs + 1, n_ids + len(got) // 4
                if waiting >= st.block_ids or len(rows) >= st.block_ids:
                    flush(last=False)
        if out is not None:
            flush(last=True)
            out.close()
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "path": path,
                                               "n_docs": n_docs, "n_ids": n_ids}])

    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    files = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        run, "part long, path string, n_docs long, n_ids long")
    return settle(files, "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document, from the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it. A file is read block by block, also
    where a document spans many blocks.
    """
    ship_package(files.sparkSession)

    def run(batches):
        for b in batches:
            for path, start in zip(b.column("path").to_pylist(), b.column("start").to_pylist()):
                with open_file(path) as stream:
                    reader = PlaneReader(stream)
                    blocks, data = reader.blocks("ids", "<u4"), b""
                    for documents in reader.blocks("documents", "<i8"):
                        documents, rows = documents.reshape(-1, 2), []
                        for doc, n in documents.tolist():
                            crc, left = 0, 4 * n
                            while left:
                                if not data:
                                    data = memoryview(next(blocks)).cast("B")
                                crc = zlib.crc32(data[:left], crc)
                                left, data = left - min(left, len(data)), data[left:]
                            rows.append((None if doc == NO_ID else doc, start, n, crc))
                            start += n
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    starts = files.select("part", "path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    return starts.repartitionByRange(max(files.count(), 1), "part").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write documents as ids of the lower-case word vocabulary and read the files back."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_subdir(docs.sparkSession, "token-ids")
    return read_token_files(write_token_files(docs, file, folder, TokenSettings(words_apart=True)))


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids in the written files."""
    return tokenize_documents(table(spark, folder, "documents"))
