"""Quality filtering by weak supervision.

Each rule votes that a text is good or bad, or abstains. Expectation-maximisation estimates
how accurate every rule is from how the rules agree, without labels, and a text is kept if
its probability of being good, given all votes, is high enough. The estimate needs only the
number of texts with each pattern of votes, at most 2 to the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from tallyspark.llm.common import SPACES, stored

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII = bytes(range(128))
#: Words of a window in which different words are counted. Over a whole text their share falls
#: with its length in any prose.
VARIETY_WINDOW = 5000
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_capitals",
    "n_letters", "n_shouts", "n_function_words",
)

#: For each fault: the measure, what it is divided by, the share from which its rule votes
#: that a text is bad, and the share up to which the text shows no trace of the fault. The
#: rule ``prose`` votes that a text is good if it has no trace of most faults.
FAULTS = {
    "symbols": ("n_symbols", "n_words", 0.25, 0.04),
    "repeated_windows": ("n_repeat_words", "n_words", 0.30, 0.05),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.30, None),
    "few_different_words": ("n_words", "n_distinct_words", 8.0, 4.0),
    "capitals": ("n_capitals", "n_letters", 0.30, 0.10),
    "shouting": ("n_shouts", "n_words", 0.20, 0.03),
    "long_words": ("word_chars", "n_words", 14.0, None),
}
#: Share of function words from which a text reads as sentences. This rule votes that a text
#: is good whatever faults it has, so it can outweigh a fault that a clean text shows by chance.
LEAST_FUNCTION_WORDS = 0.15
#: Frequent small words of many languages, in small letters as inside a sentence.
FUNCTION_WORDS = frozenset(
    """
    the of and to in is that it for was on with as by at be this are or an not from have but they which
    der die das und ist von zu den mit ein eine nicht des dem im auf für sich als auch es werden wird
    le la les de des du et un une est que qui dans pour pas sur par au avec ne se sont ce
    el los las y en una por con para del al lo su como más pero no
    il di che per non sono della del i gli da si nel
    o a os as do da e em um uma não com dos na
    het een van en dat op te zijn voor niet met
    i w na z że się nie do jest
    och att det som en på av är för inte
    ve bir bu için ile da de
    и в не на что с по как это из к от для но а о
    і у на що з та до не
    και το η ο του της να με για από τον την είναι
    في من على إلى أن التي الذي عن مع هذا هذه ما لا كان
    है के में की का और से को पर यह एक हैं ने भी कि
    """.encode().split()
)


def repeated_words(words: list[bytes], window: int = 8) -> int:
    """Words that lie in a run of ``window`` words found at least twice, the first included."""
    if len(words) <= window:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    count = len(words) - window + 1
    runs = np.zeros(count, np.uint64)
    for i in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + (ids[i : i + count] ^ (ids[i : i + count] >> np.uint64(29)))
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    change = np.zeros(len(words) + 1, np.int64)
    again = np.flatnonzero(times[which] > 1)
    np.add.at(change, again, 1)
    np.add.at(change, again + window, -1)
    return int((np.cumsum(change) > 0).sum())


def measures(text: str | None) -> tuple[int, ...]:
    """The counts named in ``MEASURES``; all 0 for a null text.

    Words are runs of characters other than ASCII white space, lines those with a word.
    Different words are counted in each window of ``VARIETY_WINDOW`` words and added up.
    Letters and capitals are those of all scripts.
    """
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    capitals = len(data) - len(data.translate(None, CAPITALS))
    small = len(data) - len(data.translate(None, CAPITALS.lower()))
    others = "".join(filter(str.isalpha, data.translate(None, ASCII).decode()))
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        sum(len(set(words[i : i + VARIETY_WINDOW])) for i in range(0, len(words), VARIETY_WINDOW)),
        capitals + sum(map(str.isupper, others)),
        capitals + small + len(others),
        data.count(b"!!"),
        sum(map(FUNCTION_WORDS.__contains__, words)),
    )


def text_measures(text: Column | str) -> Column:
    """The measures of each text as a struct of longs."""

    def count(texts: pa.Array) -> pa.Array:
        rows = np.array([measures(t) for t in texts.to_pylist()], np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], list(MEASURES))

    return arrow_udf(count, T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))(text)


def rule_votes(measured: str) -> Column:
    """Votes on the struct ``measured``, one letter for each rule: good, bad or ``-``."""
    votes, clean = [], F.lit(True)
    for of, per, bad, trace in FAULTS.values():
        share = F.try_divide(F.col(f"{measured}.{of}"), F.col(f"{measured}.{per}"))
        votes.append(F.when(share >= bad, "b").otherwise("-"))
        if trace is not None:
            clean &= F.coalesce(share <= trace, F.lit(False))
    sentences = F.try_divide(F.col(f"{measured}.n_function_words"), F.col(f"{measured}.n_words")) >= LEAST_FUNCTION_WORDS
    return F.concat(*votes, F.when(clean, "g").otherwise("-"), F.when(sentences, "g").otherwise("-"))


def fit_votes(patterns: Iterable[tuple[str, int]], settled: float = 1e-10) -> dict[str, float]:
    """Probability that a text is good for each pattern of votes, given the patterns' counts.

    A rule that abstains says nothing; one that votes is right with an accuracy of its own.
    Each round takes the accuracies from the texts' probabilities and these from the
    accuracies. Rules start as right nine times in ten, which also counts as ten votes, and
    none gets worse than chance. Rounds go on until no probability moves by more than
    ``settled``. Neither class is favoured: a text without any vote has
    probability 0.5.
    """
    patterns = list(patterns)
    if not patterns:
        return {}
    votes = np.array([["b-g".index(v) - 1 for v in p] for p, _ in patterns])
    counts = np.array([n for _, n in patterns], float)
    accuracy, good, now = np.full(votes.shape[1], 0.9), np.full(len(patterns), np.inf), np.zeros(len(patterns))
    while np.abs(now - good).max() > settled:
        good, now = now, 1 / (1 + np.exp(-votes @ np.log(accuracy / (1 - accuracy))))
        right = np.where(votes > 0, now[:, None], 1 - now[:, None]) * (votes != 0)
        accuracy = np.maximum(0.5, (counts @ right + 9) / (counts @ (votes != 0) + 10))
    return {p: float(g) for (p, _), g in zip(patterns, now, strict=True)}


def judge_quality(docs: DataFrame, text: str = "text", keep_from: float = 0.5) -> DataFrame:
    """Measures and verdict for every row of ``docs``.

    Returns ``row`` (all columns of ``docs``), ``measures``, ``quality`` (the probability of
    being good), ``base_failed`` (under 20 words, or over 30 % of them in repeated windows)
    and ``kept``. Null and empty texts fail. A rule's accuracy comes from all rows.
    """
    measured = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text_measures(text).alias("measures"))
    measured = stored(measured, "measured-texts").withColumn("votes", rule_votes("measures"))
    patterns = measured.groupBy("votes").count().collect()
    quality = fit_votes(sorted(map(tuple, patterns)))
    verdicts = docs.sparkSession.createDataFrame(sorted(quality.items()), "votes string, quality double")
    n, repeated = F.col("measures.n_words"), F.col("measures.n_repeat_words")
    base_failed = (n < 20) | (100 * repeated > 30 * n)
    return measured.join(F.broadcast(verdicts), "votes").select(
        "row", "measures", "quality", base_failed.alias("base_failed"), (~base_failed & (F.col("quality") >= keep_from)).alias("kept")
    )
