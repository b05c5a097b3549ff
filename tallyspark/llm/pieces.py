"""SentencePiece encoding with the n best segmentations, and decoding.

A text's lattice has an edge for every piece of the vocabulary that matches somewhere. Forward
Viterbi scores give the best way to every place; a backward A* search from the end, with these
scores as its exact heuristic, then meets complete segmentations in order of their score. No
piece holds a space after another character, so a text's lattice falls apart into its words:
each word is solved once and remembered, and the best combinations give those of the text.
"""

from __future__ import annotations

import heapq
import math
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from tallyspark.llm.common import worker_state

SPACE = "▁"
#: Scores are integers of this fraction, so that sums are exact and ties are ties.
SCALE = 1 << 16
NEVER = -(1 << 60)
#: Words that a worker process remembers, in about 200 bytes each, before it lets go of the rare ones.
REMEMBERED = 400_000
#: Ids of such words: long words have many.
REMEMBERED_IDS = 10 * REMEMBERED
#: Words of up to this many characters, their space included, are solved many at a time.
SHORT = 32


class Spelling:
    """Turns the piece ids of a SentencePiece model back into text."""

    def __init__(self, model: bytes):
        import sentencepiece

        p = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.prefixed = p.normalize("a").startswith(SPACE)
        self.pieces = []
        for i in range(p.get_piece_size()):
            name = p.id_to_piece(i)
            if p.is_byte(i):
                self.pieces.append(bytes([int(name[3:5], 16)]))
            else:
                self.pieces.append(b"" if p.is_control(i) else name.replace(SPACE, " ").encode())

    def decode(self, ids: list[int]) -> str:
        """Text of ``ids``; the space that the model puts before a text is taken off again."""
        data = b"".join(map(self.pieces.__getitem__, ids)).decode(errors="replace")
        return data[1:] if self.prefixed and data[:1] == " " else data


class PieceModel(dict):
    """Pieces and scores of a SentencePiece model; as a mapping, the number of each known word.

    A unigram model's scores are log probabilities. A BPE model's are ranks of merges; there, a
    piece gets the log probability that its rank has under Zipf's law.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        super().__init__()
        self.processor = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(p.get_piece_size())
        plain = [i for i in ids if not (p.is_control(i) or p.is_unknown(i) or p.is_unused(i) or p.is_byte(i))]
        score = {i: p.get_score(i) for i in plain}
        if min(score.values()) < -1000:
            by_rank = sorted(plain, key=lambda i: (-score[i], i))
            norm = math.log(sum(1 / (r + 2) for r in range(len(by_rank))))
            score = {i: -math.log(r + 2) - norm for r, i in enumerate(by_rank)}
        lowest = min(score.values())
        # Every beginning of a piece is here too, with None, to end a search early.
        self.edges: dict[str, tuple[int, int] | None] = {}
        for i in plain:
            piece = p.id_to_piece(i)
            for n in range(1, len(piece)):
                self.edges.setdefault(piece[:n], None)
            self.edges[piece] = (i, round(score[i] * SCALE))
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p.id_to_piece(i)) for i in plain)
        self.bytes = {p.id_to_piece(i): i for i in ids if p.is_byte(i)}
        self.rare = round((lowest - 10) * SCALE)
        for i in range(128 if self.bytes else 0):  # a byte piece is as good as a piece of its own
            if not self.edges.get(chr(i)):
                self.edges[chr(i)] = (self.bytes[f"<0x{i:02X}>"], self.rare)
        self.unknown = p.unk_id()
        self._index_edges()
        self.score, self.gap, self.first, self.ids = array("q"), array("q"), array("q", [0]), array("i")
        self.again: set[int] = set()

    def _forget(self) -> None:
        """Let go of all words but those that came again since the last time."""
        kept = [(word, i) for word, i in self.items() if i in self.again]
        known = np.array([i for _, i in kept], np.int64)
        ids, at, size = self._ids_of(known)
        score, gap = (np.frombuffer(a, np.int64)[known] for a in (self.score, self.gap))
        self.clear()
        self.again.clear()
        self.update((word, i) for i, (word, _) in enumerate(kept))
        self.score, self.gap, self.first = (array("q", a.tobytes()) for a in (score, gap, np.append(at, len(ids))))
        self.ids = array("i", ids.tobytes())

    def _ids_of(self, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of words by number, one word after the other, with each word's place and size there."""
        first = np.frombuffer(self.first, np.int64)
        start, size = first[known], first[known + 1] - first[known]
        at = np.cumsum(size) - size
        return np.frombuffer(self.ids, np.int32)[np.repeat(start - at, size) + np.arange(size.sum())], at, size

    def _index_edges(self) -> None:
        """The edges by a hash of their characters, for many words at a time."""
        width = max(map(len, self.edges))
        codes = _codes(list(self.edges), width)
        size = np.fromiter(map(len, self.edges), np.int64, len(self.edges))
        key, keys = np.zeros(len(codes), np.uint64), np.zeros(len(codes), np.uint64)
        for i in range(width):
            key = _extended(key, codes[:, i])
            keys[size == i + 1] = key[size == i + 1]
        order = np.argsort(keys)
        edges = [e or (-1, NEVER) for e in self.edges.values()]
        self.keys = keys[order]
        if (self.keys[1:] == self.keys[:-1]).any():
            raise ValueError("two pieces have the same hash")
        self.edge_ids, self.edge_scores = (np.array([e[i] for e in edges], np.int64)[order] for i in range(2))

    def learn(self, words: list[str]) -> None:
        """Solve many new short words at once, as ``__missing__`` does one by one."""
        for width in (8, 16, SHORT):
            some = [w for w in words if width // 2 <= len(w) + 1 < width or (width == 8 and len(w) < 3)]
            for at in range(0, len(some), 4096):
                self._learn(some[at : at + 4096], width)

    def _learn(self, words: list[str], width: int) -> None:
        codes = _codes([SPACE + w for w in words], width)
        size, every = np.fromiter(map(len, words), np.int64, len(words)) + 1, np.arange(len(words))
        best, back = (np.full((len(words), width + 1), NEVER) for _ in range(2))
        best[:, 0] = 0
        back[every, size] = 0
        by, chosen = np.zeros(best.shape, np.int64), np.full(best.shape, -1)
        odd, edges = np.zeros(len(words), bool), []
        for i in range(width):
            rows = np.flatnonzero(size > i)
            key = np.zeros(len(rows), np.uint64)
            for j in range(i + 1, width + 1):
                key = _extended(key, codes[rows, j - 1])
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                alive = (self.keys[at] == key) & (size[rows] >= j)
                if j == i + 1:
                    odd[rows[~alive | (self.edge_ids[at] < 0)]] = True
                rows, key, at = rows[alive], key[alive], at[alive]
                if not len(rows):
                    break
                whole = self.edge_ids[at] >= 0
                to, score = rows[whole], self.edge_scores[at[whole]]
                found = best[to, i] + score
                better = found >= best[to, j]
                best[to[better], j], by[to[better], j] = found[better], j - i
                chosen[to[better], j] = self.edge_ids[at[whole]][better]
                edges.append((i, j, to, score))
        path, place = np.full(best.shape, -1), size.copy()
        while len(rows := np.flatnonzero(place > 0)):
            rows = rows[~odd[rows]] if odd.any() else rows
            if not len(rows):
                break
            path[rows, place[rows]] = chosen[rows, place[rows]]
            place[rows] -= by[rows, place[rows]]
        gap, top = np.full(len(words), -NEVER), best[every, size]
        for i, j, to, score in reversed(edges):
            rest = back[to, j] + score
            back[to, i] = np.maximum(back[to, i], rest)
            loss = np.where((path[to, j] >= 0) & (by[to, j] == j - i), -NEVER, top[to] - best[to, i] - rest)
            gap[to] = np.minimum(gap[to], loss)
        sound = np.flatnonzero(~odd)
        path, first = path[sound], len(self.score)
        ends = len(self.ids) + np.cumsum((path >= 0).sum(axis=1))
        self.ids.frombytes(path[path >= 0].astype(np.int32).tobytes())
        for into, values in ((self.first, ends), (self.score, top[sound]), (self.gap, gap[sound])):
            into.frombytes(values.astype(np.int64).tobytes())
        self.update(zip((words[i] for i in sound.tolist()), range(first, len(self.score)), strict=True))

    def fallback(self, char: str) -> tuple[tuple[int, ...], int]:
        """Ids and score of a character that no piece covers: its bytes, or the unknown piece."""
        data = char.encode()
        ids = tuple(self.bytes.get(f"<0x{b:02X}>", self.unknown) for b in data) if self.bytes else (self.unknown,)
        return ids, self.rare * len(ids)

    def lattice(self, word: str) -> tuple[list[int], list[tuple[int, int, tuple[int, ...], int]]]:
        """Forward Viterbi scores of all places, and the edges ``start, end, ids, score``."""
        size, known = len(word), self.edges
        best, edges = [0] + [NEVER] * size, []
        for i in range(size):
            here, single = best[i], False
            for j in range(i + 1, size + 1):
                edge = known.get(word[i:j], 0)
                if edge == 0:
                    break
                if edge is not None:
                    single = single or j == i + 1
                    edges.append((i, j, edge[:1], edge[1]))
                    if here + edge[1] > best[j]:
                        best[j] = here + edge[1]
            if not single:
                ids, score = self.fallback(word[i])
                edges.append((i, i + 1, ids, score))
                best[i + 1] = max(best[i + 1], here + score)
        return best, edges

    def n_best(self, word: str, n: int) -> list[tuple[int, tuple[int, ...]]]:
        """The ``n`` best segmentations of ``word`` as score and ids, best first.

        Among equal scores, the one that the search completes first comes first.
        """
        best, edges = self.lattice(word)
        into: list[list] = [[] for _ in range(len(word) + 1)]
        for start, end, ids, score in edges:
            into[end].append((start, ids, score))
        # Entries: minus the score of the best whole path, order, place, score of the tail, tail.
        heap, order, found = [(-best[-1], 0, len(word), 0, None)], 0, []
        while heap and len(found) < n:
            _, _, place, behind, tail = heapq.heappop(heap)
            if place == 0:
                ids = []
                while tail:
                    ids += tail[0]
                    tail = tail[1]
                found.append((behind, tuple(ids)))
                continue
            for start, ids, score in into[place]:
                order -= 1
                heapq.heappush(heap, (-(best[start] + behind + score), order, start, behind + score, (ids, tail)))
        return found

    def __missing__(self, word: str) -> int:
        """Solve a new word: its best ids, its score, and how much worse the next best is."""
        whole = SPACE + word if self.by_word else word
        best, edges = self.lattice(whole)
        top, place, path, back = best[-1], len(whole), [], [NEVER] * len(whole) + [0]
        gap = -NEVER
        for edge in reversed(edges):
            start, end, ids, score = edge
            rest = back[end] + score
            if rest > back[start]:
                back[start] = rest
            if end == place and best[start] + score == best[end]:
                path.append(ids)
                place = start
            elif top - best[start] - rest < gap:
                gap = top - best[start] - rest
        for ids in reversed(path):
            self.ids.extend(ids)
        self.first.append(len(self.ids))
        self.score.append(top)
        self.gap.append(gap)
        if len(word) <= 64:
            self[word] = len(self.score) - 1
        return len(self.score) - 1

    def split(self, text: str) -> list[str]:
        """Words of a normalised text, each without the space mark that begins it."""
        if not self.by_word or not text:
            return [text] if text else []
        if SPACE * 2 not in text and text[-1:] != SPACE:
            return text.split(SPACE)[1:]
        return [w[1:] for w in re.findall(f"{SPACE}+[^{SPACE}]*", text)]

    def encode(self, text: str, n: int) -> tuple[np.ndarray, int, list[tuple[int, list[tuple[int, int, tuple[int, ...]]]]]]:
        """Best ids, their score, and the next ``n - 1`` segmentations as score and edits.

        An edit ``at, drop, ids`` puts ``ids`` in the place of ``drop`` ids of the best
        segmentation from ``at`` on.
        """
        return next(self.encode_all([text], n))

    def encode_all(self, texts: list[str], n: int) -> Iterator[tuple]:
        """``encode`` for each of ``texts``, whose new words are solved together."""
        texts = [self.processor.normalize(t) for t in texts]
        if self.by_word:  # also for a model without a space before the text
            texts = [t if t[:1] in ("", SPACE) else SPACE + t for t in texts]
        split = [self.split(t) for t in texts]
        if len(self.score) > REMEMBERED or len(self.ids) > REMEMBERED_IDS:
            self._forget()
        words = set().union(*split)
        new = {w for w in words if w not in self}
        self.again.update(map(self.__getitem__, words - new))
        if self.by_word:
            self.learn([w for w in new if len(w) + 1 < SHORT])
        return (self._encode(words, n) for words in split)

    def _encode(self, words: list[str], n: int) -> tuple:
        if not words:
            return np.zeros(0, np.int32), 0, []
        known = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        ids, at, size = self._ids_of(known)
        score = int(np.frombuffer(self.score, np.int64)[known].sum())
        gaps = np.frombuffer(self.gap, np.int64)[known]
        nearest = np.argsort(gaps, kind="stable")[: n - 1] if len(gaps) < 4 * n else _least(gaps, n - 1)
        ways: list[tuple[int, list]] = [(0, [])]
        for i in nearest.tolist():
            if gaps[i] >= -NEVER:
                continue
            here, drop = int(at[i]), int(size[i])
            own = tuple(ids[here : here + drop].tolist())
            options = self.n_best(SPACE + words[i] if self.by_word else words[i], n)
            top = options[0][0]
            others = [(top - s, [(here, drop, o)]) for s, o in options if o != own]
            ways = heapq.nsmallest(n, [*ways, *((a + b, x + y) for a, x in ways for b, y in others)], key=lambda w: w[0])
        return ids, score, [(score - loss, sorted(edits)) for loss, edits in ways[1:]]


def _codes(words: list[str], width: int) -> np.ndarray:
    """Code points of words, one row each, padded with 0."""
    text = "".join(w.ljust(width, "\0") for w in words)
    return np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(-1, width)


def _extended(key: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of strings with one more character each."""
    key = (key + codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return key ^ (key >> np.uint64(32))


def _least(values: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` least values in order, equal ones by place."""
    limit = np.partition(values, n)[n]
    below, level = np.flatnonzero(values < limit), np.flatnonzero(values == limit)
    some = np.concatenate([below, level[: max(0, n - len(below))]])
    return some[np.argsort(values[some], kind="stable")][:n]


def _model(proto: bytes) -> PieceModel:
    return worker_state(("pieces", zlib.crc32(proto)), lambda: PieceModel(proto))


def _spelling(proto: bytes) -> Spelling:
    return worker_state(("spelling", zlib.crc32(proto)), lambda: Spelling(proto))


EDIT = pa.struct([("at", pa.int32()), ("drop", pa.int32()), ("ids", pa.list_(pa.int32()))])
OTHER = pa.struct([("score", pa.float64()), ("edits", pa.list_(EDIT))])


def encode_pieces(text: Column | str, model: bytes, n: int = 4, decoded: bool = False) -> Column:
    """Struct ``ids, score, others`` for each text: the best segmentation and the next ``n - 1``.

    Each of ``others`` has its score and the edits that make it from ``ids``; there are fewer
    if the text has fewer segmentations. ``model`` is the content of a SentencePiece model
    file. Null and empty texts have no ids. With ``decoded``, the struct also has
    ``round_trip``: whether ``ids`` decode to the text, tested where they are made.
    """

    def encode(texts: pa.Array) -> pa.Array:
        parts = [some(texts[at : at + 256]) for at in range(0, max(1, len(texts)), 256)]
        return pa.concat_arrays(parts)

    def some(texts: pa.Array) -> pa.Array:
        plain = [t or "" for t in texts.to_pylist()]
        rows = list(_model(model).encode_all(plain, n))
        lengths = np.cumsum([0, *(len(r[0]) for r in rows)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(lengths, pa.array(np.concatenate([np.zeros(0, np.int32), *(r[0] for r in rows)])))
        others = [
            [{"score": s / SCALE, "edits": [{"at": a, "drop": d, "ids": i} for a, d, i in edits]} for s, edits in r[2]]
            for r in rows
        ]
        score = pa.array([r[1] / SCALE for r in rows], pa.float64())
        fields = {"ids": ids, "score": score, "others": pa.array(others, pa.list_(OTHER))}
        if decoded:
            decode = _spelling(model).decode
            fields["round_trip"] = pa.array((decode(r[0].tolist()) == t for r, t in zip(rows, plain, strict=True)), pa.bool_())
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    edit = "struct<at:int,drop:int,ids:array<int>>"
    kind = f"ids:array<int>,score:double,others:array<struct<score:double,edits:array<{edit}>>>"
    return arrow_udf(encode, f"struct<{kind},round_trip:boolean>" if decoded else f"struct<{kind}>")(text)


def decode_pieces(ids: Column | str, model: bytes) -> Column:
    """Text of each array of ids; null for null."""

    def decode(lists: pa.Array) -> pa.Array:
        # A worker that only decodes needs no lattice, and lists of one text at a time.
        spelling = _spelling(model)
        return pa.array((spelling.decode(i.values.to_numpy().tolist()) if i.is_valid else None for i in lists), pa.string())

    return arrow_udf(decode, T.StringType())(ids)
