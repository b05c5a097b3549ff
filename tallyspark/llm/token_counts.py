"""Token counts of a BPE tokenizer with word ends, without making the tokens.

Only the number of tokens matters, so the merges run on numbers alone: the pre-tokens of many
texts lie one after another in one ragged array of symbol ids. In each round every pre-token
applies its own pair of lowest rank, wherever it has it, and those without such a pair leave
the array. What remains of a pre-token then is its number of tokens.
"""

from __future__ import annotations

import json
import os
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from tallyspark.llm.common import worker_state

#: Words whose counts a worker process remembers, in about 120 bytes each.
REMEMBERED = 1_000_000
#: White space inside a word of ASCII white space, and what some tokenizers may take for it.
ODD_SPACE = re.compile(r"[\s\x1c-\x1f\u180e\u200b\ufeff]")
NO_RANK = np.iinfo(np.int64).max


class TokenCounter:
    """Counts tokens as the tokenizer does that ``tokenizer_json`` describes.

    It must be a BPE model whose pre-tokens leave white space out, so that the words of a text
    count separately. Strings of special tokens in a text are one token each.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        model, special = spec["model"], spec.get("added_tokens", [])
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        plain = not any(model.get(k) for k in ("dropout", "unk_token", "byte_fallback", "ignore_merges", "continuing_subword_prefix"))
        whole = not any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in special)
        if model["type"] != "BPE" or not plain or not whole or self._pre_tokens(" \n"):
            raise ValueError("token counts need a plain BPE tokenizer that drops white space")
        self.special = re.compile("|".join(re.escape(t["content"]) for t in special) or r"(?!)")
        self.words: dict[bytes, int] = {}
        self._index_merges(model["vocab"], model["merges"], model.get("end_of_word_suffix") or "")

    def _index_merges(self, vocab: dict[str, int], merges: list, suffix: str) -> None:
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        made = {vocab[a + b]: rank for rank, (a, b) in reversed(list(enumerate(pairs)))}
        if any(max(made.get(vocab[a], -1), made.get(vocab[b], -1)) >= rank for rank, (a, b) in enumerate(pairs)):
            raise ValueError("a merge comes before one that makes its parts")
        # A character that the vocabulary lacks gives no token.
        single = [t for t in vocab if len(t) == 1]
        self.symbols = np.full((2, max(map(ord, single), default=0) + 2), -1, np.int64)
        for t in single:
            self.symbols[:, ord(t)] = vocab[t], vocab.get(t + suffix, -1)

    def _normalised(self, text: str) -> str:
        return self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text

    def _pre_tokens(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(self._normalised(text))

    def merged_lengths(self, pre_tokens: list[str]) -> np.ndarray:
        """Symbols that are left of each pre-token after all merges."""
        sizes = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        codes = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4").astype(np.int64)
        last = np.zeros(len(codes), np.int64)
        last[np.cumsum(sizes)[sizes > 0] - 1] = 1
        ids = self.symbols[last, np.minimum(codes, self.symbols.shape[1] - 1)]
        owner = np.repeat(np.arange(len(pre_tokens)), sizes)[ids >= 0]
        ids = ids[ids >= 0]
        counts = np.bincount(owner, minlength=len(pre_tokens))
        while len(ids) > 1:
            key = ids[:-1] * self.size + ids[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.append(np.where((self.keys[at] == key) & (owner[:-1] == owner[1:]), self.ranks[at], NO_RANK), NO_RANK)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(ids))))
            pairs = np.flatnonzero((rank == lowest) & (rank < NO_RANK))
            # Of overlapping pairs, as in "aaa", the first, third and so on are applied.
            begins = np.maximum.accumulate(np.where(np.diff(pairs, prepend=-2) > 1, pairs, 0))
            pairs = pairs[(pairs - begins) % 2 == 0]
            ids[pairs] = self.merged[rank[pairs]]
            stays = lowest < NO_RANK
            stays[pairs + 1] = False
            np.subtract.at(counts, owner[pairs], 1)
            ids, owner = ids[stays], owner[stays]
        return counts

    def _learn(self, words: list[bytes]) -> None:
        """Count the tokens of new words together."""
        texts = b" ".join(words).decode().split(" ")
        alone = {i for i, t in enumerate(texts) if not t.isascii() and ODD_SPACE.search(t) or self.special.search(t)}
        pre_tokens, owner, counts = [], [], np.zeros(len(words), np.int64)
        for i in alone:
            parts = self.special.split(texts[i])
            counts[i] = len(parts) - 1
            found = [t for part in parts if part for t, _ in self._pre_tokens(part)]
            pre_tokens += found
            owner += [i] * len(found)
        # The others share one call. No white space is in them, so they are still apart after it.
        others = np.array([i for i in range(len(words)) if i not in alone], np.int64)
        joined = self._normalised(" ".join(texts[i] for i in others))
        found = self.tokenizer.pre_tokenizer.pre_tokenize_str(joined)
        ends = np.cumsum([len(t) + 1 for t in joined.split(" ")])
        place = np.searchsorted(ends, [span[0] for _, span in found], "right")
        owner = np.concatenate([np.array(owner, np.int64), others[place]])
        lengths = self.merged_lengths(pre_tokens + [t for t, _ in found])
        counts += np.bincount(owner, lengths, len(words)).astype(np.int64)
        self.words.update(zip(words, counts.tolist(), strict=True))

    def count(self, texts: list[bytes]) -> list[int]:
        """Tokens of each text in UTF-8."""
        split = [t.split() for t in texts]
        used = set()
        for words in split:
            used.update(words)
        new = list(used.difference(self.words))
        if len(self.words) + len(new) > REMEMBERED:
            # Words of these texts stay, as they are likely to come again.
            self.words = {w: self.words[w] for w in used.difference(new)}
        for at in range(0, len(new), 8192):
            self._learn(new[at : at + 8192])
        return [sum(map(self.words.__getitem__, words)) for words in split]


def count_tokens(text: Column | str, tokenizer_json: str) -> Column:
    """Number of tokens of each text, without tokens for its begin and end.

    Null and empty texts have none. Only the column ``text`` is read; any length is fine.
    """

    def count(texts: pa.Array) -> pa.Array:
        counter = worker_state(("counter", zlib.crc32(tokenizer_json.encode())), lambda: TokenCounter(tokenizer_json))
        parts = (texts[at : at + 256].cast(pa.binary()) for at in range(0, len(texts), 256))
        return pa.array([n for part in parts for n in counter.count([t or b"" for t in part.to_pylist()])], pa.int64())

    return arrow_udf(count, T.LongType())(F.col(text) if isinstance(text, str) else text)
