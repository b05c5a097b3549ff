"""Token ids in binary files of fixed-width packed integers.

Every id takes the fewest bits that the vocabulary needs. Ids are packed in blocks whose byte
offsets the file lists, so a reader unpacks any range with a few numpy operations and without
touching the rest. A file holds, little-endian:

    8 bytes   ``PKIDS001``
    4 x u64   bits of an id, ids of a block, number of ids, number of documents
    u64 each  byte offset of every block in the file, then the end of the last one
    u64 each  place of every document's first id, then the number of ids
    i64 each  document id (0 where it is null)
    u8 each   1 where the document id isn't null, padded to 8 bytes
    blocks    64 ids in as many 64-bit words as an id has bits, the last 64 padded with 0
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import drop_worker_state, stored, worker_state

MAGIC = b"PKIDS001"
BLOCK = 4096
#: Ids after which a task begins a new file, at the end of a document.
FILE_IDS = 4_000_000
#: Words whose ids an encoder remembers.
REMEMBERED = 600_000
#: How byte-level tokenizers write a space in their vocabulary.
SPACE = "\u0120"


def pack(ids: np.ndarray, bits: int) -> np.ndarray:
    """Ids in ``bits`` bits each as 64-bit words, padded to whole groups of 64 ids."""
    lanes = np.zeros(-(-len(ids) // 64) * 64, np.uint64)
    lanes[: len(ids)] = ids
    lanes = lanes.reshape(-1, 64)
    words = np.zeros((len(lanes), bits), np.uint64)
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        words[:, word] |= lanes[:, i] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= lanes[:, i] >> np.uint64(64 - shift)
    return words.ravel()


def unpack(words: np.ndarray, bits: int) -> np.ndarray:
    """The ids in ``words``, padding included."""
    words = words.reshape(-1, bits)
    lanes = np.empty((len(words), 64), np.uint64)
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        lanes[:, i] = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            lanes[:, i] |= words[:, word + 1] << np.uint64(64 - shift)
    return (lanes & np.uint64((1 << bits) - 1)).astype(np.uint32).ravel()


def file_bytes(doc_ids: Sequence[int | None], ids: Sequence[np.ndarray], vocabulary: int) -> bytes:
    """One file with the ids of each document."""
    bits = max(1, (vocabulary - 1).bit_length())
    every = np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.uint32)
    body = b"".join(pack(every[at : at + 64 * BLOCK], bits).astype("<u8").tobytes() for at in range(0, len(every), 64 * BLOCK))
    starts = np.cumsum([0, *map(len, ids)]).astype("<u8")
    names = np.array([i or 0 for i in doc_ids], "<i8").tobytes()
    named = bytes(i is not None for i in doc_ids).ljust(-(-len(doc_ids) // 8) * 8, b"\0")
    blocks = -(-len(every) // BLOCK)
    head = len(MAGIC) + 8 * (4 + blocks + 1) + starts.nbytes + len(names) + len(named)
    offsets = head + np.minimum(np.arange(blocks + 1) * (BLOCK // 64 * bits * 8), len(body))
    counts = np.array([bits, BLOCK, len(every), len(doc_ids)], "<u8")
    return b"".join([MAGIC, counts.tobytes(), offsets.astype("<u8").tobytes(), starts.tobytes(), names, named, body])


class TokenFile:
    """Random access to a file's ids; ``data`` is its bytes or a memory map of them."""

    def __init__(self, data):
        self.data = memoryview(data)
        if bytes(self.data[:8]) != MAGIC:
            raise ValueError("this isn't a file of packed token ids")
        self.bits, self.block, self.n_ids, self.n_docs = (int(x) for x in np.frombuffer(self.data, "<u8", 4, 8))
        blocks, at = -(-self.n_ids // self.block), 40
        self.offsets = np.frombuffer(self.data, "<u8", blocks + 1, at).astype(np.int64)
        self.starts = np.frombuffer(self.data, "<u8", self.n_docs + 1, at := at + 8 * (blocks + 1)).astype(np.int64)
        names = np.frombuffer(self.data, "<i8", self.n_docs, at := at + 8 * (self.n_docs + 1))
        named = np.frombuffer(self.data, np.uint8, self.n_docs, at + 8 * self.n_docs)
        self.doc_ids = [n if known else None for n, known in zip(names.tolist(), named.tolist(), strict=True)]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop``; only their blocks are read."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = start // self.block, (stop - 1) // self.block
        at, end = self.offsets[first], self.offsets[last + 1]
        found = unpack(np.frombuffer(self.data, "<u8", (end - at) // 8, at), self.bits)
        return found[start - first * self.block : stop - first * self.block]

    def document(self, i: int) -> np.ndarray:
        """Ids of the file's document number ``i``."""
        return self.ids(self.starts[i], self.starts[i + 1])


class Encoder:
    """Encodes texts with a tokenizer of the tokenizers library, remembering frequent words.

    A byte-level tokenizer never joins a space and what follows to what stands before it, so
    the words of a text can be encoded one by one. Other tokenizers get whole texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        before = spec.get("pre_tokenizer") or {}
        self.by_word = (
            spec.get("normalizer") is None
            and before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
            and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in spec.get("added_tokens", []))
        )
        self.words: dict[str, bytes] = {}
        tokens = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(tokens.values(), default=0) + 1, bool)
        self.spaced[[i for token, i in tokens.items() if token.startswith(SPACE)]] = True

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(e.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        if not self.by_word:
            return [np.frombuffer(b, "<u4") for b in self._ids(texts)]
        # A first word has no space before it, so it is kept with a line break instead: no
        # other word of these lists begins with one.
        split = [self._split(t) for t in texts]
        used = set()
        for words in split:
            used.update(words)
        new = used.difference(self.words)
        if len(self.words) + len(new) > REMEMBERED:
            # Words of these texts stay, as they are likely to come again.
            self.words = {w: self.words[w] for w in used.difference(new)}
        odd = [w for w in new if " " in w or w[0] == "\n"]
        self.words.update(zip(odd, self._ids([w[1:] if w[0] == "\n" else " " + w for w in odd]), strict=True))
        self._remember(list(new.difference(odd)))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<u4") for words in split]

    def _remember(self, words: list[str]) -> None:
        """Encode words without spaces as short texts and cut the ids where a space begins a token."""
        if not words:
            return
        texts = [" " + " ".join(words[at : at + 48]) for at in range(0, len(words), 48)]
        ids = b"".join(self._ids(texts))
        starts = np.flatnonzero(self.spaced[np.frombuffer(ids, "<u4")]) * 4
        ends = [*starts[1:].tolist(), len(ids)]
        self.words.update((w, ids[a:b]) for w, a, b in zip(words, starts.tolist(), ends, strict=True))

    @staticmethod
    def _split(text: str) -> list[str]:
        if re.search(r" (?!\S)", text):
            words = re.split(r"(?= \S)", text)
            return ["\n" + words[0], *(w[1:] for w in words[1:])]
        words = text.split(" ")
        words[0] = "\n" + words[0]
        return words


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder's address, as Spark writes it."""
    parts = urlsplit(uri)
    return (fs.LocalFileSystem(), parts.path) if parts.scheme in ("", "file") else fs.FileSystem.from_uri(uri)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_json: str, vocabulary: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids in ascending order of ``id_col``.

    Null ids come first, rows with equal ids in order of a hash of their text; a null text is
    empty. ``folder`` must be new and shared by the cluster. Returns the files written, in the
    order of their names: ``part, number, name, n_ids``. A repeated task writes the same files
    again, each complete before it gets its name.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_state(("encoder", zlib.crc32(tokenizer_json.encode())), lambda: Encoder(tokenizer_json))
        store, path = _store(folder)
        part, written, names, held, size = TaskContext.get().partitionId(), [], [], [], 0

        def flush() -> None:
            name = f"part-{part:07d}-{len(written):05d}.ids"
            unfinished = f"{path}/_{name}-{uuid.uuid4().hex}"
            with store.open_output_stream(unfinished) as out:
                out.write(file_bytes(names, held, vocabulary))
            store.move(unfinished, f"{path}/{name}")
            written.append((part, len(written), name, size))

        store.create_dir(path, recursive=True)
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                texts = [t or "" for t in some.column(1).to_pylist()]
                for name, ids in zip(some.column(0).to_pylist(), encoder.encode(texts), strict=True):
                    names.append(name)
                    held.append(np.append(ids, np.uint32(end_id)))
                    size += len(ids) + 1
                    if size >= FILE_IDS:
                        flush()
                        names, held, size = [], [], 0
        if names:
            flush()
        yield pa.RecordBatch.from_pylist([dict(zip(("part", "number", "name", "n_ids"), w, strict=True)) for w in written], kind)

    kind = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("name", pa.string()), ("n_ids", pa.int64())])
    # The range's sample of keys passes through the driver, so it has a hash for the text.
    keys = F.col(id_col), F.xxhash64(text_col)
    ordered = docs.select(id_col, text_col).repartitionByRange(*keys).sortWithinPartitions(*keys)
    return stored(ordered.mapInArrow(write, "part int, number int, name string, n_ids long"), "token-file-list")


def read_token_files(files: DataFrame, folder: str, with_ids: bool = True) -> DataFrame:
    """Every document of the files that ``write_token_files`` listed, from the files alone.

    Returns ``doc_id, start, n_tokens, ids_crc32`` and, if wanted, ``ids``. ``start`` counts the
    ids of all documents before it; the checksum is that of the ids as little-endian unsigned
    32-bit integers.
    """
    spark = files.sparkSession
    before, parts = 0, []
    for part, size in files.groupBy("part").agg(F.sum("n_ids")).orderBy("part").collect():  # one row for each task
        parts.append((part, before))
        before += size
    if not parts:
        return spark.createDataFrame([], f"doc_id long, start long, n_tokens long, ids_crc32 long{', ids array<int>' if with_ids else ''}")
    parts = spark.createDataFrame(parts, "part int, part_start long")
    earlier = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.withColumn("before", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0))).join(parts, "part")
    starts = stored(starts.select("name", (F.col("part_start") + F.col("before")).alias("file_start")), "token-file-starts")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_worker_state("encoder")  # the words of the writing tasks aren't needed any more
        for batch in batches:
            for i in range(len(batch)):
                file = TokenFile(batch.column(1)[i].as_buffer())
                for at in range(0, file.n_docs, 1024):
                    end = min(file.n_docs, at + 1024)
                    bounds = file.starts[at : end + 1] - file.starts[at]
                    ids = file.ids(file.starts[at], file.starts[end])
                    data, places = memoryview(ids.astype("<u4", copy=False)).cast("B"), (4 * bounds).tolist()
                    columns = {
                        "name": pa.array([batch.column(0)[i].as_py()] * (end - at), pa.string()),
                        "doc_id": pa.array(file.doc_ids[at:end], pa.int64()),
                        "start": pa.array(file.starts[at:end]),
                        "n_tokens": pa.array(np.diff(bounds)),
                        "ids_crc32": pa.array([zlib.crc32(data[a:b]) for a, b in zip(places[:-1], places[1:], strict=True)], pa.int64()),
                    }
                    if with_ids:
                        columns["ids"] = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids.view(np.int32)))
                    yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    found = spark.read.format("binaryFile").option("pathGlobFilter", "part-*.ids").load(folder)
    found = found.select(F.element_at(F.split("path", "/"), -1).alias("name"), "content")
    kept = "n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    docs = found.mapInArrow(read, f"name string, doc_id long, start long, {kept}").join(starts, "name")
    return docs.select("doc_id", (F.col("file_start") + F.col("start")).alias("start"), *(c.split()[0] for c in kept.split(", ")))
