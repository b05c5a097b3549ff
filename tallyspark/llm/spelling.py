"""Rare spellings of frequent words, found by walking a trie with one edit allowed.

The trie of all words is a distributed table of edges. The walk is a table of states: a word,
how much of it is matched, the node reached and the edits made. Each round joins the states
with the edges one level deeper. A state whose word is matched with one edit where another
word ends makes the two neighbours.

One edit leaves the first or the second half of a word as it is. So there is a second trie of
the words spelt backwards, and in both a word starts at the node of its unchanged half, where
few words are left to meet. An edge knows which letters come next and next but one, which
ends most wrong paths before they become states.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import stored

#: Levels of a trie. Longer words take more letters at a level and have tries of their own.
LEVELS = 16


def _step(length: Column) -> Column:
    """Letters that words of a length take at each level, a power of two."""
    return F.pow(2, F.ceil(F.log2(F.greatest(length, F.lit(LEVELS)) / LEVELS))).cast("int")


def _node(prefix: Column) -> Column:
    """Name of the node where ``prefix`` ends, in the trie of its direction and step."""
    return F.concat(F.when(F.col("back"), "-").otherwise("+"), F.col("step"), F.lit(":"), prefix)


def _bit(letter: Column) -> Column:
    """One of 64 bits for a letter; 0 for an empty text."""
    return F.when(letter == "", F.lit(0).cast("long")).otherwise(F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter) % 64))


def _edges(texts: DataFrame) -> DataFrame:
    """Edges of the tries: ``node, depth, label``, the bits of the next two letters, and ``end_n``.

    ``end_n`` is the count of the word that ends there, if any. Edges above the first node
    where a word may start aren't needed.
    """
    half = F.floor((F.length("text") - 1) / 2)
    levels = F.sequence(F.floor(half / F.col("step")).cast("int"), (F.ceil(F.length("text") / F.col("step")) - 1).cast("int"))
    texts = texts.withColumn("step", _step(F.length("text"))).withColumn("depth", F.explode(levels))
    start = F.col("depth") * F.col("step")
    after, second = (F.substring("text", start + F.col("step") + i, F.lit(1)) for i in (1, 2))
    return (
        texts.groupBy("depth", _node(F.substring("text", F.lit(1), start)).alias("node"), F.substring("text", start + 1, F.col("step")).alias("label"))
        .agg(F.bit_or(_bit(after)).alias("follow"), F.bit_or(_bit(second)).alias("second"), F.max(F.when(after == "", F.col("n"))).alias("end_n"))
    )


def _starts(texts: DataFrame) -> DataFrame:
    """First state of every word in the tries of its own length and of words one longer."""
    length = F.length("text")
    half = F.when(F.col("back"), length - F.floor(length / 2)).otherwise(F.floor(length / 2))
    steps = F.array_distinct(F.array(_step(length), _step(length + 1)))
    texts = texts.withColumn("step", F.explode(steps)).withColumn("depth", F.floor(half / F.col("step")).cast("int"))
    place = (F.col("depth") * F.col("step")).cast("int")
    return texts.select("depth", "text", "n", "back", "step", place.alias("place"), F.lit(None).cast("string").alias("other"))


def _walk(states: DataFrame, edges: DataFrame, depth: int) -> DataFrame:
    """States one level below ``depth``; those that reached the end of another word have ``end_n``.

    A state that has made its edit knows the ``other`` word as far as it got, with the rest of
    its own word behind.
    """
    place, step, letter = F.col("place"), F.col("step"), lambda at: F.substring("text", at, F.lit(1))
    states = states.select(
        "*", _node(F.substring(F.coalesce("other", "text"), F.lit(1), depth * step)).alias("node"), F.substring("text", place + 1, step).alias("part"), (F.length("text") - place).alias("left"),
        *(_bit(letter(place + step + i)).alias(f"bit{i}") for i in range(3)),
    )
    size, part, left, follow = F.length("label"), F.col("part"), F.col("left"), F.col("follow")
    ends = F.col("end_n").isNotNull()
    # Whether an edge can go on, or end, where the word is after the same letters or one fewer.
    leads = lambda i, j: (follow.bitwiseAND(F.col(i)) != 0) & ((F.col(j) == 0) | (F.col("second").bitwiseAND(F.col(j)) != 0))
    fits = leads("bit1", "bit2") | (ends & (left == size))
    fits_late = leads("bit0", "bit1") | (ends & (left == size - 1))
    same = F.col("label") == part
    # Of two words that differ in one letter, only the smaller one makes the step.
    replaces = fits & (F.col("label") > part) & (size == F.length("part")) & ((size == 1) | (F.levenshtein("label", "part") == 1))
    inserts = fits_late & ((size == 1) | (F.levenshtein(F.substring("part", F.lit(1), size - 1), "label") == 1))
    after = lambda taken: F.concat(F.substring("text", F.lit(1), place), "label", F.substring("text", place + taken + 1, F.length("text")))
    move = lambda when, taken, other: F.when(when, F.struct((place + taken).alias("place"), other.alias("other")))

    here = states["node"] == edges["next_node"]
    edited = states.where("other IS NOT NULL").join(edges, here & same & fits).withColumn("move", F.struct((place + size).alias("place"), "other"))
    # A word without an edit can also get its letter after its own end.
    deeper = same & (follow != 0)
    unedited = states.where("other IS NULL").join(edges, here & (deeper | replaces | inserts))
    moves = move(deeper, size, F.col("other")), move(replaces, size, after(size)), move(inserts, size - 1, after(size - 1))
    unedited = unedited.withColumn("move", F.explode(F.array_compact(F.array(*moves))))
    done = F.col("move.other").isNotNull() & (F.col("move.place") == F.length("text"))
    return edited.unionByName(unedited).select(
        "text", "n", "back", "step", "move.place", "move.other", F.when(done, F.col("end_n")).alias("end_n")
    )


def neighbours(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (columns ``word, n``; no word twice) that are one edit apart.

    An edit inserts, deletes or replaces one code point. Returns ``word, n, other, other_n``,
    each pair both ways.
    """
    both = words.select(F.explode(F.array(F.lit(False), F.lit(True))).alias("back"), "word", "n")
    texts = both.select("back", F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word")).alias("text"), "n")
    edges, starts = stored(_edges(texts), "trie-edges"), stored(_starts(texts), "trie-starts")
    first, last = edges.agg(F.min("depth"), F.max("depth")).first()
    if first is None:
        return words.select("word", "n", F.col("word").alias("other"), F.col("n").alias("other_n")).limit(0)
    walked: list[DataFrame] = []
    for depth in range(first, last + 1):
        states = starts.where(F.col("depth") == depth).drop("depth")
        if walked:
            states = states.unionByName(walked[-1].where("end_n IS NULL").drop("end_n"))
        level = edges.where(F.col("depth") == depth).select(F.col("node").alias("next_node"), "label", "follow", "second", "end_n")
        walked.append(stored(_walk(states, level, depth), "trie-states"))
    met = reduce(DataFrame.unionByName, walked).where("end_n IS NOT NULL")
    whole = lambda c: F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c))
    found = met.select(whole("text").alias("word"), "n", whole("other").alias("other"), F.col("end_n").alias("other_n")).distinct()
    return found.unionByName(found.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))


def group_spellings(occurrences: DataFrame, word_col: str = "word", least_length: int = 7, least_count: int = 2, factor: int = 10) -> DataFrame:
    """The frequent word that each rare spelling stands for.

    ``occurrences`` has one row for each time a word is used; nulls and words of under
    ``least_length`` code points or ``least_count`` uses are left out. Returns one row per
    word: its count ``n``, its number of neighbours ``n_near``, its ``form`` (the most frequent
    neighbour, ties to the smallest, if ``factor`` times as frequent) with ``form_n``, and its
    ``root``, where following the forms ends. A word without a form is its own root.
    """
    word = F.col(word_col)
    words = occurrences.where(F.length(word) >= least_length).groupBy(word.alias("word")).agg(F.count("*").alias("n"))
    words = stored(words.where(F.col("n") >= least_count), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("form")))
    near = neighbours(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    has_form = -F.col("best.n") >= factor * F.col("n")
    near = stored(near.select("word", "n_near", F.when(has_form, F.col("best.form")).alias("form"), F.when(has_form, -F.col("best.n")).alias("form_n")), "near-words")
    roots = near.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        # Each round doubles the number of forms followed.
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")), "roots")
        if not roots.where("moved").head(1):
            break
        roots = roots.drop("moved")
    found = words.join(near, "word", "left").join(roots.drop("moved"), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
