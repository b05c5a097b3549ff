"""Which ids of two tokenizers stand for the same text, counted over a corpus.

Both tokenizers encode every text. Where a token of each ends at the same byte, the text is
cut, and the tokens between two cuts form a group. All pairs of a group are linked, and a
pair's count is the number of documents that have it linked.

Most groups are one token of each kind. There, an array over the first vocabulary says which
id of the second one has the same bytes, and a vector as long as that vocabulary counts the
documents. Only pairs from irregular groups are shuffled, once for each block of documents.
The counts then go back to the blocks that have the pairs, so a frequent pair costs a row for
each block and not for each document.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from tallyspark.llm.common import stored, worker_state

#: Links of the documents in one block, and documents in it, at most about this many.
BLOCK_LINKS, BLOCK_DOCUMENTS = 2_000_000, 8192
#: Text units that a worker process remembers, in about 300 bytes each.
REMEMBERED = 500_000
#: Links of a group from which its repeated ids are counted instead of laid out.
WIDE = 4096
#: Places before a space where neither tokenizer can have a token that goes on.
CUT = re.compile(r"(?<=\S)(?= )|(?<=[^ ])(?= \S)")


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the others follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _spans(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Places ``first`` to ``first + size - 1`` for each pair, one after another."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


class Aligner:
    """Groups the tokens of texts; units of text that came before are remembered."""

    def __init__(self, tokenizer_json: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        import sentencepiece
        from tokenizers import Tokenizer

        before = json.loads(tokenizer_json).get("pre_tokenizer") or {}
        self.a, self.b = Tokenizer.from_str(tokenizer_json), sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("alignment needs a byte-level tokenizer and pieces that begin with their spaces")
        alphabet = byte_alphabet()
        vocabulary = self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(map(alphabet.get, token)) if all(c in alphabet for c in token) else token.encode()
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        first = {data: i for i, data in reversed(list(enumerate(self.b_bytes))) if not self.b.is_control(i)}
        first |= {data: i for i, data in enumerate(self.b_bytes) if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))}
        #: For each id of the first tokenizer, the second one's id with the same bytes, or -1.
        self.same = np.array([first.get(data, -1) for data in self.a_bytes], np.int64)
        self.sizes = [np.fromiter(map(len, data), np.int64, len(data)) for data in (self.a_bytes, self.b_bytes)]
        self.names = np.array([str(i) for i in range(max(map(len, self.sizes)))], object)
        self.digits = np.fromiter(map(len, self.names), np.int64, len(self.names))
        self._forget()

    def _forget(self) -> None:
        self.units: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts, self.first = np.zeros((0, 4), np.int64), np.zeros(1, np.int64)
        self.codes, self.times = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self, units: list[str]) -> list[tuple]:
        """Align new units of text together; those that the tokenizers change get number -1."""
        text = "".join(units)
        data = text.encode()
        a = np.array(self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        # The second tokenizer puts the first space there itself, but not before nothing.
        b = np.array(self.b.encode(text[1:]) or [self.b.piece_to_id("▁")], np.int64)
        if b"".join(map(self.a_bytes.__getitem__, a.tolist())) != data or b"".join(map(self.b_bytes.__getitem__, b.tolist())) != data:
            if len(units) == 1:
                self.units[units[0]] = -1
                return []
            half = len(units) // 2
            return self._learn(units[:half]) + self._learn(units[half:])
        unit_ends = np.cumsum([len(u.encode()) for u in units])
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        n_a, n_b = np.bincount(a_group, minlength=len(cuts)), np.bincount(b_group, minlength=len(cuts))
        unit = np.searchsorted(unit_ends, cuts)
        b_first = np.cumsum(n_b) - n_b

        narrow = n_a * n_b <= WIDE
        own = np.flatnonzero(narrow[a_group])
        across = n_b[a_group[own]]
        found = [(a_group[own].repeat(across), a[own].repeat(across), b[_spans(b_first[a_group[own]], across)], np.ones(across.sum(), np.int64))]
        for g in np.flatnonzero(~narrow):
            x, y = (np.unique(ids[group == g], return_counts=True) for ids, group in ((a, a_group), (b, b_group)))
            size = len(x[0]) * len(y[0])
            found.append((np.full(size, g), x[0].repeat(len(y[0])), np.tile(y[0], len(x[0])), np.outer(x[1], y[1]).ravel()))
        group, x, y, times = (np.concatenate(c) for c in zip(*found, strict=True))
        # An id with its same-bytes partner is coded as the id alone, other pairs follow after.
        code = np.where(self.same[x] == y, x, len(self.same) + x * len(self.b_bytes) + y)
        order = np.argsort(unit[group], kind="stable")

        sums = [np.bincount(unit, w, len(units)).astype(np.int64) for w in (n_a, n_b, np.ones(len(cuts)), n_a * n_b)]
        side = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        ids = np.concatenate([a, b])[side]
        last = np.diff(np.concatenate([2 * a_group, 2 * b_group + 1])[side], append=-1) != 0
        mark = np.where(last, np.where(side < len(a), "|", ";"), ",").astype(object)
        joined = "".join((self.names[ids] + mark).tolist())
        letters = np.bincount(unit[np.concatenate([a_group, b_group])[side]], self.digits[ids] + 1, len(units))
        ends = np.cumsum(letters).astype(np.int64).tolist()

        start = len(self.groups)
        self.groups += [joined[i : j - 1] for i, j in zip([0, *ends], ends, strict=False)]
        self.units.update(zip(units, range(start, len(self.groups)), strict=True))
        return [(np.stack(sums, axis=1), np.bincount(unit[group], minlength=len(units)), code[order], times[order])]

    def align(self, texts: list[str | None]) -> Iterator[tuple[list[int], str, np.ndarray, np.ndarray]]:
        """For each text: its numbers of tokens, groups and links, its groups, and its links.

        A text that a tokenizer changes has none. Links are distinct codes with their times.
        """
        split = [self._split(t) if t else [] for t in texts]
        if len(self.groups) > REMEMBERED:
            self._forget()
        used = set()
        for units in split:
            used.update(units)
        new = used.difference(self.units)
        # Joined, such units are cut where they were: each begins with one space and a letter.
        plain = [u for u in new if not u[1:2].isspace() and u[1:] and u[-1] != " "]
        parts = []
        for at in range(0, len(plain), 4096):
            parts += self._learn(plain[at : at + 4096])
        for unit in new.difference(plain):
            parts += self._learn([unit])
        if parts:
            counts, sizes, codes, times = zip(*parts, strict=True)
            self.counts = np.concatenate([self.counts, *counts])
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(np.concatenate(sizes))])
            self.codes = np.concatenate([self.codes, *codes])
            self.times = np.concatenate([self.times, *times]).astype(np.int32)
        return map(self._document, split)

    @staticmethod
    def _split(text: str) -> list[str]:
        if re.search(r" \s| \Z|\A\s", text):
            return CUT.split(" " + text)
        return [" " + word for word in text.split(" ")]

    def _document(self, units: list[str]) -> tuple[list[int], str, np.ndarray, np.ndarray]:
        known = np.fromiter(map(self.units.__getitem__, units), np.int64, len(units))
        if not len(known) or known.min() < 0:
            return [0, 0, 0, 0], "", np.zeros(0, np.int64), np.zeros(0, np.int32)
        at = _spans(self.first[known], self.first[known + 1] - self.first[known])
        order = np.argsort(self.codes[at], kind="stable")
        codes, times = self.codes[at][order], self.times[at][order]
        first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        groups = ";".join(map(self.groups.__getitem__, known.tolist()))
        return self.counts[known].sum(axis=0).tolist(), groups, codes[first], np.add.reduceat(times, first)


class Alignment:
    """The tokens of a byte-level tokenizer and of a SentencePiece model aligned over ``docs``.

    The first tokenizer gets each text after a space, the second puts that space there itself;
    strings of special tokens are plain text. Null and empty texts, and those that a tokenizer
    changes, have no tokens. Repeated rows count as documents of their own. Only ``id_col`` and
    ``text_col`` are read.
    """

    def __init__(self, docs: DataFrame, tokenizer_json: str, model: bytes, id_col: str = "doc_id", text_col: str = "text"):
        self.id_col = id_col
        aligner = lambda: worker_state(
            ("aligner", zlib.crc32(tokenizer_json.encode()), zlib.crc32(model)), lambda: Aligner(tokenizer_json, model)
        )
        own = Aligner(tokenizer_json, model)
        self.same, self.b_size = own.same, len(own.b_bytes)
        long, ints, longs = T.LongType(), T.ArrayType(T.IntegerType()), T.ArrayType(T.LongType())
        counts = ("n_a", "n_b", "n_groups", "n_links")
        fields = [("block", long), ("id", docs.schema[id_col].dataType), *((c, long) for c in counts), ("groups_sha256", T.StringType())]
        # The last two describe a whole block, in a row of their own.
        fields += [("links", ints), ("times", ints), ("pairs", longs), ("documents", ints)]
        schema = T.StructType([T.StructField(*f) for f in fields])
        self.blocks = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(_blocks(aligner), schema), "token-blocks")

    def pairs(self) -> DataFrame:
        """All linked ids ``a, b`` and the number of ``documents`` that have them linked."""
        same, b_size = self.same, self.b_size

        def ids(codes: pa.Array) -> pa.Array:
            code = np.asarray(codes)
            a, b = np.divmod(code - len(same), b_size)
            partner = same[np.minimum(code, len(same) - 1)]
            both = np.where(code < len(same), code, a), np.where(code < len(same), partner, b)
            return pa.StructArray.from_arrays(list(map(pa.array, both)), ["a", "b"])

        return self._counted().select(arrow_udf(ids, "struct<a:long,b:long>")("pair").alias("ids"), "documents").select("ids.*", "documents")

    def _counted(self) -> DataFrame:
        pairs = self.blocks.where("pairs IS NOT NULL").select(F.explode(F.arrays_zip("pairs", "documents")).alias("p"))
        return pairs.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.documents").alias("documents"))

    def documents(self) -> DataFrame:
        """One row for each document, with ``groups_sha256`` (the digest of its groups) and sums.

        ``n_best`` counts the links whose pair is in as many documents as any other of the same
        first id; ``count_sum`` adds the pairs' counts over all links.
        """
        n_same, b_size = len(self.same), self.b_size
        counted = stored(self._counted(), "pair-counts")
        first_id = F.when(F.col("pair") < n_same, F.col("pair")).otherwise(F.floor((F.col("pair") - n_same) / b_size))
        shared, highest = np.zeros(n_same, np.int64), np.zeros(n_same, np.int64)
        alone = F.max(F.when(F.col("pair") < n_same, F.col("documents")))
        # At most one row for each id of the first vocabulary.
        for a, one, most in counted.groupBy(first_id.alias("a")).agg(alone, F.max("documents")).collect():
            shared[a], highest[a] = one or 0, most
        asked = self.blocks.where("pairs IS NOT NULL").select(F.col("block").alias("asking"), F.posexplode("pairs").alias("place", "pair"))
        found = asked.where(F.col("pair") >= n_same).join(counted, "pair").select("asking", "place", "pair", "documents")

        def score(docs: pa.Table, pairs: pa.Table) -> pa.Table:
            place, pair, count = (np.asarray(pairs[c].combine_chunks()) for c in ("place", "pair", "documents"))
            # Links are ids with their same-bytes partner, then places in the block's list of pairs.
            counts = np.concatenate([shared, np.zeros(max(place, default=-1) + 1, np.int64)])
            best = counts == np.concatenate([highest, np.zeros(len(counts) - n_same, np.int64)])
            counts[n_same + place], best[n_same + place] = count, count == highest[(pair - n_same) // b_size]
            sums = []
            for chunk in docs.select(["links", "times"]).to_batches():
                links, times = (np.asarray(c.flatten()) for c in chunk.columns)
                ends = np.cumsum([0, *chunk.column(0).value_lengths().to_pylist()])
                sums += [np.diff(np.append(0, np.cumsum(times * v[links]))[ends]) for v in (best, counts)]
            none = [np.zeros(0, np.int64)]
            out = docs.drop_columns(["block", "links", "times"])
            out = out.append_column("n_best", pa.array(np.concatenate(sums[::2] or none), pa.int64()))
            return out.append_column("count_sum", pa.array(np.concatenate(sums[1::2] or none), pa.int64()))

        docs = self.blocks.where("pairs IS NULL").drop("pairs", "documents")
        schema = T.StructType([f for f in docs.schema if f.name not in ("block", "links", "times")])
        schema = schema.add("n_best", T.LongType()).add("count_sum", T.LongType())
        scored = docs.groupBy("block").cogroup(found.groupBy("asking")).applyInArrow(score, schema)
        return scored.withColumnRenamed("id", self.id_col)


def _blocks(aligner):
    """Aligns documents and packs them into blocks, each with the count of its own pairs."""

    def pack(number: int, ids: list, counts: list, digests: list, codes: list, times: list, n_same: int) -> Iterator[pa.RecordBatch]:
        every = np.concatenate(codes)
        pairs, place, documents = np.unique(every, return_inverse=True, return_counts=True)
        # Pairs of ids with the same bytes are numbered by the first one, whatever the block.
        links = np.where(every < n_same, every, n_same + place).astype(np.int32)
        ends = np.cumsum([0, *map(len, codes)]).astype(np.int32)
        n = len(digests)
        lists = [pa.ListArray.from_arrays(ends, pa.array(v)) for v in (links, np.concatenate(times).astype(np.int32))]
        columns = [pa.array(np.full(n, number)), pa.concat_arrays(ids), *map(pa.array, np.array(counts, np.int64).T.copy()), pa.array(digests)]
        names = ["block", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "times", "pairs", "documents"]
        nothing = lambda size: [pa.nulls(size, pa.list_(pa.int64())), pa.nulls(size, pa.list_(pa.int32()))]
        for at in range(0, n, 1024):
            some = [c.slice(at, 1024) for c in (*columns, *lists)]
            yield pa.RecordBatch.from_arrays([*some, *nothing(len(some[0]))], names=names)
        whole = [pa.array([pairs]), pa.array([documents.astype(np.int32)])]
        yield pa.RecordBatch.from_arrays([columns[0][:1], *(pa.nulls(1, c.type) for c in (*columns[1:], *lists)), *whole], names=names)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, number, size = aligner(), TaskContext.get().partitionId(), 0, 0
        held: tuple[list, ...] = ([], [], [], [], [])
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                held[0].append(some.column(0))
                for counts, groups, codes, times in own.align(some.column(1).to_pylist()):
                    digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                    for into, value in zip(held[1:], (counts, digest, codes, times), strict=True):
                        into.append(value)
                    size += len(codes)
                if size >= BLOCK_LINKS or len(held[1]) >= BLOCK_DOCUMENTS:
                    yield from pack((part << 32) + number, *held, len(own.same))
                    number, size, held = number + 1, 0, ([], [], [], [], [])
        if held[1]:
            yield from pack((part << 32) + number, *held, len(own.same))

    return align
