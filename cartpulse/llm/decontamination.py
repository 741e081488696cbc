"""Benchmark decontamination: find every word window of a benchmark item in the documents.

A window is found through its rarest shingle. All windows that occur must contain
that shingle, so it is the whole prefix that an exact containment join needs; its
place in the window and the window's length then leave one stretch of the document
to compare word by word.

1. One pass over the documents keeps the stretches of words that are covered by
   shingles of the benchmark. A bit table of fixed size decides; it may let too much
   through, never too little.
2. How often each benchmark shingle occurs in those stretches is its frequency in all
   documents. Windows with a shingle that never occurs are out.
3. The stretches' shingles meet the rarest shingle of each window, and the words
   around them are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.llm.common import ascii_lower, table, written

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW, SHINGLE = 10, 5
#: 64-bit words of the bit table: 128 KB at least, 2 MB at most.
LEAST_WORDS, MOST_WORDS = 2 ** 14, 2 ** 18
#: Windows up to this number are sent to every task; more are shuffled.
FEW_WINDOWS = 100_000


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def indices(n: Column) -> Column:
    """0 to n - 1; none for n below 1."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def shingle(words: Column, i: Column, length: int | Column) -> Column:
    return F.xxhash64(F.slice(words, i + 1, length))


def item_windows(items: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """Distinct ``item_id, window`` (an array of words). Short items are one window; items without words none."""
    words = items.select(F.col(id_col).alias("item_id"), words_of(F.col(text_col)).alias("w")).filter(F.size("w") > 0)
    length = F.least(F.lit(window), F.size("w"))
    return (words.select("item_id", F.explode(F.transform(
        indices(F.size("w") - length + 1), lambda i: F.slice("w", i + 1, length))).alias("window")).distinct())


def bit_table(hashes: DataFrame, words: int) -> Column:
    """An array of 64-bit words in which the bits of all hashes are set, as a scalar subquery."""
    slot = F.pmod(F.col("shingle"), F.lit(words * 64))
    marked = (hashes.select(F.floor(slot / 64).cast("long").alias("at"), (slot % 64).cast("int").alias("bit"))
                    .groupBy("at").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("mask")))
    places = hashes.sparkSession.range(words).join(marked, F.col("id") == F.col("at"), "left")
    return (places.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", F.coalesce("mask", F.lit(0)).alias("mask")))),
                                   lambda x: x["mask"]).alias("bits")).scalar())


def covered_runs(words: Column, bits: Column, table_words: int, lengths: list[int]) -> Column:
    """The longest stretches of a document covered by marked shingles: ``start`` and ``words``."""
    def marked(i: Column) -> Column:
        hit = F.lit(False)
        for k in lengths:
            slot = F.pmod(shingle(words, i, k), F.lit(table_words * 64))
            hit = hit | (F.bit_get(F.element_at(bits, F.shiftright(slot, 6).cast("int") + 1), (slot % 64).cast("int")) == 1)
        return hit

    reach = max(lengths, default=1)
    span = "struct<s:int,e:int>"

    def step(acc: Column, i: Column) -> Column:
        done = F.when(acc["e"] >= 0, F.concat(acc["done"], F.array(F.struct(acc["s"].alias("s"), acc["e"].alias("e"))))
                      ).otherwise(acc["done"])
        return (F.when(i <= acc["e"], F.struct(acc["done"].alias("done"), acc["s"].alias("s"), (i + reach).alias("e")))
                 .otherwise(F.struct(done.alias("done"), i.alias("s"), (i + reach).alias("e"))))

    start = F.struct(F.array().cast(f"array<{span}>").alias("done"), F.lit(-1).alias("s"), F.lit(-1).alias("e"))
    runs = F.aggregate(F.filter(indices(F.size(words)), marked), start, step, lambda acc: F.when(
        acc["e"] >= 0, F.concat(acc["done"], F.array(F.struct(acc["s"].alias("s"), acc["e"].alias("e"))))).otherwise(acc["done"]))
    return F.transform(runs, lambda r: F.struct(
        r["s"].alias("start"), F.slice(words, r["s"] + 1, r["e"] - r["s"]).alias("words")))


def covered_length(intervals: Column) -> Column:
    """How many positions sorted intervals ``s, e`` cover together."""
    def step(acc: Column, x: Column) -> Column:
        return F.struct((acc["n"] + F.greatest(F.lit(0), x["e"] - F.greatest(x["s"], acc["e"]))).alias("n"),
                        F.greatest(acc["e"], x["e"]).alias("e"))
    return F.aggregate(intervals, F.struct(F.lit(0).alias("n"), F.lit(0).alias("e")), step, lambda acc: acc["n"])


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                  text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, text_key, n_words, n_hit, items``.

    ``n_hit`` counts the words inside any occurrence of an item's window, ``items`` is the set of
    items with such windows, ``text_key`` the digest of the text. Null or empty texts have no
    words; items without words match nothing; an item with a null id marks words but isn't listed.
    """
    windows = item_windows(items, window, item_id_col, item_text_col)
    depth = F.least(F.lit(SHINGLE), F.size("window"))
    parts = windows.select("item_id", "window", F.posexplode(F.transform(
        indices(F.size("window") - depth + 1), lambda i: shingle(F.col("window"), i, depth))).alias("offset", "shingle"))
    parts = written(parts, "windows")
    facts = parts.agg(F.count_distinct("shingle").alias("n"),
                      F.collect_set(F.least(F.lit(SHINGLE), F.size("window"))).alias("lengths")).first()
    table_words = LEAST_WORDS
    while table_words < MOST_WORDS and table_words * 4 < facts["n"]:
        table_words *= 2
    lengths = sorted(facts["lengths"])

    tokens = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                         F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_key"),
                         words_of(F.col(text_col)).alias("w"))
    tokens = tokens.withColumn("bits", bit_table(parts.select("shingle").distinct(), table_words))
    rows = written(tokens.select("row", "doc_id", "text_key", F.size("w").alias("n_words"),
                                 covered_runs(F.col("w"), F.col("bits"), table_words, lengths).alias("runs")), "runs")

    runs = rows.select("row", F.explode("runs").alias("run")).select("row", "run.start", "run.words")
    before, after = max(0, window - SHINGLE), window

    def shingles(k: int) -> Column:
        """All shingles of k words, each with the words that a window around it can reach."""
        def at(i: Column) -> Column:
            first = F.greatest(i - before, F.lit(0))
            return F.struct(i.alias("i"), shingle(F.col("words"), i, k).alias("shingle"), (i - first).alias("lead"),
                            F.slice("words", first + 1, i - first + after).alias("around"))
        return F.transform(indices(F.size("words") - k + 1), at)

    found = runs.select("row", "start", F.inline(F.concat(
        F.array().cast("array<struct<i:int,shingle:bigint,lead:int,around:array<string>>>"),
        *[shingles(k) for k in lengths])))
    often = found.groupBy("shingle").agg(F.count("*").alias("often"))
    rarest = (parts.join(often, "shingle", "left")
                   .groupBy("item_id", "window")
                   .agg(F.min(F.struct(F.coalesce("often", F.lit(0)).alias("often"), "shingle", "offset")).alias("r"))
                   .filter(F.col("r.often") > 0)
                   .select("item_id", "window", F.col("r.shingle").alias("rare"), F.col("r.offset").alias("offset")))
    rarest = written(rarest, "rarest")
    if rarest.count() <= FEW_WINDOWS:
        rarest = F.broadcast(rarest)
    inside = F.col("lead") >= F.col("offset")
    same = F.slice("around", F.greatest(F.col("lead") - F.col("offset"), F.lit(0)) + 1, F.size("window")) == F.col("window")
    first = F.col("start") + F.col("i") - F.col("offset")
    hits = (found.join(rarest, (F.col("shingle") == F.col("rare")) & inside & same)
                 .select("row", "item_id", first.alias("s"), (first + F.size("window")).alias("e"))
                 .groupBy(F.col("row").alias("hit_row"))
                 .agg(F.array_sort(F.collect_set(F.struct("s", "e"))).alias("places"), F.collect_set("item_id").alias("items")))
    return (rows.drop("runs").join(hits, F.col("row") == F.col("hit_row"), "left")
                .select("doc_id", "text_key", F.col("n_words").cast("long").alias("n_words"),
                        F.coalesce(covered_length(F.col("places")), F.lit(0)).cast("long").alias("n_hit"),
                        F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items")))


def decontaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that hold any window of a benchmark item.

    Null and empty texts stay, as do all documents where there are no items. Repeated rows stay or go together.
    """
    bad = (contamination(docs, items, text_col=text_col, **options).filter(F.col("n_hit") > 0)
           .select(F.col("text_key").alias("__bad")).distinct())
    key = F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    return docs.join(bad, key == F.col("__bad"), "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
