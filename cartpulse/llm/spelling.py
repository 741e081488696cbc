"""Spelling variants: words one edit apart, and the common form that each rare one stands for.

Pairs are found by pivotal grams. Bigrams are ranked from rare to common over the whole vocabulary. The three
rarest of a word, ties included, are its prefix. Two disjoint ones among them are its pivots, chosen by dynamic
programming for the fewest words that hold them. One edit can change only one of two disjoint bigrams, so of two
words one edit apart, the one whose prefix ends earlier in the ranking has a pivot that is in the other's prefix.
That pivot stands at the same place, counted from the end that the edit didn't move, and all letters on that side of it are the
same. A join on the pivot with these letters finds every pair; the edit distance confirms it.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.llm.common import ascii_lower, table, written

#: Letters of words: Latin with the accents of Western European languages.
LETTERS = "[A-Za-zÀ-ÿ]"
#: Bigrams are numbered up to here, so that their counts have a fixed size in any alphabet. Two that share a number only add candidates.
GRAMS = 1 << 16
#: Where more letters than this remain on the side of the edit, the half of them that it leaves alone is part of the key.
OPEN = 4


def pivots(places: list[int], costs: list[int], count: int = 2, width: int = 2) -> list[int]:
    """Which ``count`` grams cost least together without overlapping; ``places`` ascend, and each gram takes ``width`` letters."""
    cheapest: list[list[tuple[float, list[int]]]] = [[(0, [])] * (len(places) + 1)]
    for k in range(count):
        row: list[tuple[float, list[int]]] = [(float("inf"), [])]
        for i, place in enumerate(places):
            cost, chosen = cheapest[k][bisect_right(places, place - width)]
            row.append(min(row[-1], (cost + costs[i], [*chosen, i])))
        cheapest.append(row)
    return cheapest[count][-1][1]


def word_occurrences(docs: DataFrame, least_length: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, word`` for every run of at least ``least_length`` letters; only A-Z become lower-case. Null texts have none."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(runs).alias("word")).withColumn("word", ascii_lower(F.col("word")))


def near_words(counts: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for every two words of ``counts`` (``word, n``, no word twice) that are one edit apart, both ways round.

    Words need at least four letters. Rows spread over the pairs' keys; adaptive execution splits a key that many words share.
    """
    def letter(place: Column) -> Column:
        return F.ascii(F.substring("word", place, F.lit(1)))

    grams = F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.pmod(letter(i) * 911 + letter(i + 1), F.lit(GRAMS)))
    words = counts.select("word", "n", grams.alias("grams"))
    held = np.zeros(GRAMS, np.int64)
    for r in words.select(F.explode("grams").alias("gram")).groupBy("gram").count().collect():  # at most GRAMS rows
        held[r.gram] = r["count"]
    kind = pa.list_(pa.struct([("gram", pa.int32()), ("place", pa.int32()), ("pivot", pa.bool_())]))

    def prefixes(column: pa.Array) -> pa.Array:
        out = []
        for grams in column.to_pylist():
            ranked = sorted((int(held[g]), g, i) for i, g in enumerate(grams))
            prefix = sorted((i, cost, g) for cost, g, i in ranked if (cost, g) <= ranked[2][:2])
            chosen = pivots([i for i, _, _ in prefix], [cost for _, cost, _ in prefix])
            out.append([{"gram": g, "place": i, "pivot": k in chosen} for k, (i, _, g) in enumerate(prefix)])
        return pa.array(out, kind)

    ranked = written(words.select("word", "n", F.arrow_udf(prefixes, "array<struct<gram:int,place:int,pivot:boolean>>")("grams").alias("grams")),
                     "word-grams")
    def keyed(grams: DataFrame, longer: list[int]) -> DataFrame:
        """``word, n, key`` for all that an edit beside a gram can leave alone in words ``longer`` by so many letters."""
        word, place, keys = F.col("word"), F.col("g.place"), []
        after = (F.substring(word, F.lit(1), place + 2), F.substring(word, place + 3, F.char_length(word)))
        before = (F.substring(word, place + 1, F.char_length(word)), F.substring(word, F.lit(1), place))
        for side, (kept, rest) in enumerate([after, before]):
            size = F.char_length(rest)
            keys.append(F.when(size + longer[0] <= OPEN, F.xxhash64(F.lit(side), kept)))
            for more in longer:
                first, last = F.floor((size + more) / 2).cast("int"), F.ceil((size + more) / 2).cast("int")
                halves = [F.xxhash64(F.lit(side + 2), kept, F.substring(rest, F.lit(1), first)),
                          F.xxhash64(F.lit(side + 4), kept, F.substring(rest, size - last + 1, last))]
                keys += [F.when(size + longer[-1] > OPEN, half) for half in halves]
        return grams.select("word", "n", F.explode(F.array(*keys)).alias("key")).filter("key IS NOT NULL")

    grams = ranked.select("word", "n", F.explode("grams").alias("g"))
    a, b = keyed(grams.filter("g.pivot"), [0]).alias("a"), keyed(grams, [-1, 1]).alias("b")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.levenshtein("a.word", "b.word", 1) == 1))
    x, y = F.struct("a.word", "a.n"), F.struct("b.word", "b.n")
    once = pairs.select(F.least(x, y).alias("x"), F.greatest(x, y).alias("y")).distinct()
    both = once.select(F.explode(F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y")))).alias("p"))
    return both.select("p.x.word", "p.x.n", F.col("p.y.word").alias("near"), F.col("p.y.n").alias("near_n"))


def spelling_forms(words: DataFrame, least_length: int = 7, least_count: int = 2, factor: int = 10) -> DataFrame:
    """One row per distinct word: ``word, form, root, n, n_near, form_n``.

    ``words`` has one row per occurrence, in the column ``word``; nulls and other columns are ignored. Words with fewer than
    ``least_length`` letters (four at least) or ``least_count`` occurrences are left out. ``n_near`` counts the words one inserted,
    deleted or replaced letter away. The most frequent of them is the word's ``form`` if it occurs ``factor`` times as often; of
    equally frequent ones the first in code-point order. ``root`` follows forms to the last, and is the word itself where it has none.
    An empty table gives no rows.
    """
    if least_length < 4 or factor < 2:
        raise ValueError("words need at least four letters, and forms at least twice their occurrences")
    counts = written(words.filter(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
                          .filter(F.col("n") >= least_count), "words")
    best = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"), F.first("n").alias("of"))
    common = -F.col("best.col1") >= factor * F.col("of")
    near = written(best.select("word", "n_near", F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.col1")).alias("form_n")),
                   "near-words")

    # Every step doubles how far a root lies ahead. Counts grow with each form, so that chains are short and end.
    roots = near.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                        "roots")
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            break
    return (counts.join(near, "word", "left").join(roots, "word", "left")
                  .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))


def document_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The common form of every repeated word of the documents."""
    return spelling_forms(word_occurrences(table(spark, data_dir, "documents")))
