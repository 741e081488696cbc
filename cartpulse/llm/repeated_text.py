"""Removal of long passages that occur more than once in the corpus, found by suffix sorting.

A passage of at least ``window`` bytes is repeated if each of its windows of that length also
starts somewhere else. Windows find each other through their smallest hash of a few bytes: equal windows
have the same one, so a text is cut wherever the smallest hash changes, and each window lies
in exactly one piece under one key.

1. A key with one piece has no repeated windows, unless the piece repeats itself. That rules
   out most of the corpus from numbers alone.
2. Keys whose pieces are all equal repeat as a whole.
3. Only different pieces under one key, and those that repeat themselves, are fetched as bytes, one of each, and
   their suffixes sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.llm.common import row_digest, table, written
from cartpulse.llm.groups import runs
from cartpulse.llm.hashing import chunks, mixed, powers, text_bytes
from cartpulse.llm.suffix_groups import repeated_windows

#: Bytes whose hash can mark a window (texts that share less never meet), and windows that a piece has at most.
MARK, LONGEST_PIECE = 48, 1024
#: Bytes that a task sorts at a time, if its keys are small.
SORTED_AT_ONCE = 1 << 21
#: Keys with more different pieces are compared window by window.
MOST_PIECES = 4096
_BASE = 0x9E3779B97F4A7C15


def hashes_of(sums: np.ndarray, start: np.ndarray | slice, length: np.ndarray | int, inverse: np.ndarray) -> np.ndarray:
    return mixed((sums[start + length] - sums[start]) * inverse[start])


def running_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From which the hash of any stretch of ``data`` follows at once."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), dtype=np.uint64, out=sums[1:])
    return sums, powers(pow(_BASE, -1, 1 << 64), len(data) + 1)


def cut(window: int):
    """A function from texts to pieces ``row_key, start, windows, key, digest, again``.

    ``again`` marks pieces in which a window may occur twice.
    """
    marks = window - MARK + 1  # hashes in a window

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            data, at = text_bytes(batch.column("text"))
            if len(data) < window:
                continue
            sums, inverse = running_sums(data)
            least = hashes = mixed((sums[MARK:] - sums[:-MARK]) * inverse[:len(data) - MARK + 1])
            width = 1
            while width * 2 <= marks:
                least = np.minimum(least[:-width], least[width:])
                width *= 2
            if width < marks:
                least = np.minimum(least[:width - marks], least[marks - width:])
            owner = np.repeat(np.arange(len(at) - 1), np.diff(at))[:len(least)]
            inside = np.arange(len(least)) + window <= at[1:][owner]
            change = np.ones(len(least), bool)
            change[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
            begin = np.flatnonzero(change)
            since = np.arange(len(least)) - np.repeat(begin, np.diff(np.append(begin, len(least))))
            start = np.flatnonzero((since % LONGEST_PIECE == 0) & inside)
            stop = np.minimum(np.append(start[1:], len(least)), at[1:][owner[start]] - window + 1)
            # A window that begins with its smallest hash and is followed by one with the same: text that repeats itself.
            again = np.zeros(len(least) + 1, np.int64)
            np.cumsum((hashes[:len(least) - 1] == least[:-1]) & ~change[1:], out=again[1:-1])
            yield pa.RecordBatch.from_arrays([
                batch.column("row_key").take(pa.array(owner[start])), pa.array((start - at[owner[start]]).astype(np.int32)),
                pa.array((stop - start).astype(np.int32)), pa.array(least[start].view(np.int64)),
                pa.array(hashes_of(sums, start, stop - start + window - 1, inverse).view(np.int64)),
                pa.array(again[stop - 1] > again[start])],
                ["row_key", "start", "windows", "key", "digest", "again"])

    return pieces


def spans_of(found: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of repeated windows begin, and where the last window of each ends."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], found.astype(np.int8), [0]])))
    return edges[::2], edges[1::2] - 1 + window


def sort_pieces(window: int):
    """A function from pieces in the order of their keys to the repeated spans of each, ``key, digest, first, last``."""
    def solve(groups: list[pa.Table]) -> pa.RecordBatch:
        rows, texts, lengths, at = pa.concat_tables(groups), [], [], [0]
        for group in groups:
            pieces = group.column("bytes").to_pylist()
            texts += [b"\xff".join(pieces), b"\xfe"]
            lengths += [len(p) + 1 for p in pieces]
            at.append(at[-1] + sum(lengths[-len(pieces):]))
        # Neither byte occurs in UTF-8. With 2 added they are the smallest symbols: 0 ends a string, 1 a piece.
        symbols = np.frombuffer(b"".join(texts), np.uint8) + np.uint8(2)
        # What two suffixes share can go on from the end of a piece through most of the next one.
        found = repeated_windows(symbols, np.array(at), window, 2 * (LONGEST_PIECE + window))
        ends = np.cumsum(lengths)
        begins = ends - lengths
        piece = np.repeat(np.arange(len(ends)), lengths)
        found &= np.arange(len(symbols)) + window < ends[piece]
        first, last = spans_of(found, window)
        owner = piece[first]
        return pa.RecordBatch.from_arrays(
            [rows.column(c).combine_chunks().take(pa.array(owner)) for c in ("key", "digest")]
            + [pa.array((x - begins[owner]).astype(np.int32)) for x in (first, last)], ["key", "digest", "first", "last"])

    def solve_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for group in runs(batches, "key"):
            held.append(group)
            size += group.nbytes
            if size > SORTED_AT_ONCE:
                yield solve(held)
                held, size = [], 0
        if held:
            yield solve(held)

    return solve_all


def window_hashes(window: int):
    """A function from pieces to the digests of all their windows, ``key, digest, first, window``."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, digest, piece in zip(*(batch.column(c).to_pylist() for c in ("key", "digest", "bytes"))):
                n = len(piece) - window + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * n), pa.array([digest] * n), pa.array(np.arange(n, dtype=np.int32)),
                     pa.array([hashlib.blake2b(piece[i:i + window], digest_size=16).digest() for i in range(n)])],
                    ["key", "digest", "first", "window"])

    return hashes


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Repeated spans ``row_key, first, last`` of texts with ``row_key`` and ``text``; spans may overlap."""
    pieces = written(texts.mapInArrow(cut(window), "row_key binary, start int, windows int, key long, digest long, again boolean"),
                     "pieces")
    shared = (pieces.groupBy("key").agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"),
                                        F.max("again").alias("again"))
                    .filter("n > 1 OR again").select("key", (F.col("again") | (F.col("low") != F.col("high"))).alias("differ")))
    repeated = written(pieces.join(shared, "key"), "shared")
    different = (repeated.filter("differ").groupBy("key", "digest")
                         .agg(F.min(F.struct("row_key", "start", "windows")).alias("at"), (F.count("*") > 1).alias("whole")))
    wanted = different.groupBy(F.col("at.row_key").alias("row_key")).agg(
        F.collect_list(F.struct("key", "digest", F.col("at.start").alias("start"), F.col("at.windows").alias("windows"))).alias("pieces"))

    data = F.encode("text", "UTF-8")
    fetched = (texts.join(wanted, "row_key")
                    .select(F.inline(F.transform("pieces", lambda p: F.struct(
                        p["key"].alias("key"), p["digest"].alias("digest"),
                        F.substring(data, p["start"] + 1, p["windows"] + (window - 1)).alias("bytes")))))
                    .dropDuplicates(["key", "digest"]))  # rows repeated in the table fetch the same piece
    sizes = different.groupBy("key").count().filter(F.col("count") > MOST_PIECES).select("key")
    crowded = written(sizes, "crowded")
    sorted_spans = (fetched.join(F.broadcast(crowded), "key", "left_anti") if not crowded.isEmpty() else fetched)
    found = (sorted_spans.repartition("key").sortWithinPartitions("key")
                         .mapInArrow(sort_pieces(window), "key long, digest long, first int, last int"))
    if not crowded.isEmpty():
        each = written(fetched.join(crowded, "key").mapInArrow(
            window_hashes(window), "key long, digest long, first int, window binary"), "windows")
        often = each.groupBy("window").count().filter("count > 1").select("window")
        found = found.union(each.join(often, "window").select("key", "digest", "first", (F.col("first") + window).alias("last")))
    whole = different.filter("whole").select("key", "digest", F.lit(0).alias("first"), F.lit(None).cast("int").alias("last"))
    inner = repeated.join(found.union(whole), ["key", "digest"]).select(
        "row_key", (F.col("start") + F.col("first")).alias("first"),
        (F.col("start") + F.coalesce("last", F.col("windows") + window - 1)).alias("last"))
    return inner.union(repeated.filter("NOT differ").select(
        "row_key", F.col("start").alias("first"), (F.col("start") + F.col("windows") + window - 1).alias("last")))


def joined_spans(spans: Column) -> Column:
    """Sorted spans without overlaps; spans that touch are one."""
    def step(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        return (F.when(F.size(done) == 0, F.array(span))
                 .when(span["first"] <= last["last"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                     last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last")))))
                 .otherwise(F.concat(done, F.array(span))))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<first:int,last:int>>"), step)


def without_repeats(docs: DataFrame, window: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row_key, doc_id, data, removed, kept``: the bytes of each text, the removed spans of them, and what is left.

    Every byte covered by a string of ``window`` bytes that also starts elsewhere, in the same text
    or another, goes; all its occurrences go. Null and shorter texts stay as they are. Repeated rows
    repeat each other.
    """
    texts = docs.select(row_digest(id_col, text_col).alias("row_key"), F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    long = texts.filter(F.octet_length("text") >= window).select("row_key", "text")
    spans = (repeated_spans(long, window).groupBy(F.col("row_key").alias("key"))
             .agg(F.collect_set(F.struct("first", "last")).alias("spans")))
    removed = F.coalesce(joined_spans(F.col("spans")), F.array().cast("array<struct<first:int,last:int>>"))
    rows = (texts.join(spans, F.col("row_key") == F.col("key"), "left")
                 .select("row_key", "doc_id", F.encode("text", "UTF-8").alias("data"), removed.alias("removed")))
    ends = F.concat(F.transform("removed", lambda s: s["first"]), F.array(F.octet_length("data")))
    begins = F.concat(F.array(F.lit(0)), F.transform("removed", lambda s: s["last"]))
    parts = F.transform(F.arrays_zip(begins.alias("a"), ends.alias("b")), lambda p: F.hex(
        F.substring(F.col("data"), p["a"] + 1, p["b"] - p["a"])))
    return rows.withColumn("kept", F.when(F.size("removed") == 0, F.col("data")).otherwise(F.unhex(F.array_join(parts, ""))))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of the rest."""
    rows = without_repeats(table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return rows.select("doc_id", F.octet_length("data").cast("long").alias("n_bytes"), removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
