"""Near-duplicates by MinHash and fixed banding: documents that share at least 80% of their word shingles.

Every text has several short sequences of MinHash values, one for each band (``tree`` in the code).
Their length is the same for all texts. It is the greatest with which a pair at the threshold agrees in
some band with the target recall. Texts that agree in a band are compared by their real shingle sets.

Texts with the same shingles are one class from the start, and only one of them is
compared. A large group of texts under one prefix is cut into tiles that many tasks compare;
a tile returns how many links each text has and whom it hangs on, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartpulse.llm.common import row_digest, table, written
from cartpulse.llm.decontamination import bit_table
from cartpulse.llm.groups import connected, runs
from cartpulse.llm.hashing import all_shingles, chunks, mixed, shingle_sets

#: Texts on each side of a tile.
TILE = 512
#: Shingles of a tile that are compared at a time.
COLUMNS = 8192
#: Bytes of text that a task hashes at a time; what it holds is many times that.
CHUNK = 1 << 18
#: 64-bit words of the table that marks the texts to compare: 16 bits a text, but 16 MB at most.
MOST_WORDS = 2 ** 21


def prefix_length(trees: int, levels: int, threshold: float, recall: float) -> int:
    """The most values, up to ``levels``, with which pairs at the threshold agree in some band with the target recall."""
    length = levels
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def signatures(docs: DataFrame, trees: int, length: int, shingle: int) -> DataFrame:
    """``row_key, doc_id, set_a, set_b, prefixes``: the digest of the shingle set, and one hashed prefix for each tree.

    Texts without words have no prefixes.
    """
    multipliers = mixed(np.arange(1, trees * length + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", CHUNK):
            hashes, owner = all_shingles(batch.column("text"), shingle)
            full, first = np.unique(owner, return_index=True)
            prefixes = np.zeros((len(full), trees), np.uint64)
            least = np.zeros((2, batch.num_rows), np.uint64)
            if len(full):
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                for i, m in enumerate(multipliers):
                    tree = i // length
                    value = np.minimum.reduceat(short * np.uint32(m >> np.uint64(32) | np.uint64(1)), first)
                    prefixes[:, tree] = mixed(prefixes[:, tree] * np.uint64(0xD6E8FEB86659FD93) + value + np.uint64(tree + 1))
                sets, at = shingle_sets(batch.column("text"), shingle)
                begins = at[full]
                least[0, full] = np.add.reduceat(mixed(sets), begins)
                least[1, full] = np.add.reduceat(mixed(sets ^ np.uint64(0x5851F42D4C957F2D)), begins)
            ends = np.zeros(batch.num_rows + 1, np.int32)
            ends[full + 1] = trees
            yield pa.RecordBatch.from_arrays([
                batch.column("row_key"), batch.column("doc_id"), pa.array(least[0].view(np.int64)),
                pa.array(least[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(prefixes.ravel().view(np.int64)))],
                ["row_key", "doc_id", "set_a", "set_b", "prefixes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"row_key binary, doc_id {kind}, set_a long, set_b long, prefixes array<long>")


def with_shingles(texts: DataFrame, shingle: int) -> DataFrame:
    """``texts`` with ``shingles``, the sorted distinct shingles as 64-bit numbers end to end, in place of ``text``."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", CHUNK):
            hashes, at = shingle_sets(batch.column("text"), shingle)
            sets = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer((at * 8).astype(np.int32)), pa.py_buffer(hashes)])
            yield batch.drop_columns("text").append_column("shingles", sets)

    return texts.mapInArrow(hashed, StructType([f for f in texts.schema if f.name != "text"]).add("shingles", "binary"))


def compare(threshold: float):
    """A function that compares the texts of each tile and returns ``row_key, links, parent``."""
    schema = pa.schema([("row_key", pa.binary()), ("links", pa.int64()), ("parent", pa.binary())])

    def compare_tile(tile: pa.Table) -> pa.RecordBatch | None:
        tile = tile.sort_by("row_key").combine_chunks()
        keys = tile.column("row_key").to_pylist()
        keep = [i for i, k in enumerate(keys) if not i or keys[i - 1] != k]  # rows repeated in the table are one text
        if len(keep) < 2:
            return None
        tile, keys = tile.take(keep), [keys[i] for i in keep]
        tree, n = tile.column("tree")[0].as_py(), len(keys)
        sets = [np.frombuffer(x, np.uint64) for x in tile.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets], np.float32)
        prefixes = tile.column("prefixes").combine_chunks().flatten().to_numpy().reshape(n, -1)
        side, copies = tile.column("side").to_numpy(), tile.column("copies").to_numpy()
        # Only shingles that two texts have can add to what two texts share.
        values, numbers, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        column = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[numbers]
        row = np.repeat(np.arange(n), sizes.astype(np.int64))
        row, column = row[column >= 0], column[column >= 0]
        shared = np.zeros((n, n), np.float32)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
            a, b = np.searchsorted(column, [start, start + COLUMNS])
            present = np.zeros((n, min(COLUMNS, int(column[-1]) + 1 - start)), np.float32)
            present[row[a:b], column[a:b] - start] = 1
            shared += present @ present.T
        linked = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
        np.fill_diagonal(linked, False)
        if side[0]:  # the tile is for pairs across its two sides
            linked &= side[:, None] != side[None, :]
        for earlier in range(tree):  # a pair counts in the first tree that it shares a prefix in
            linked &= prefixes[:, earlier, None] != prefixes[None, :, earlier]
        met = linked.any(axis=1)
        if not met.any():
            return None
        parent = np.where(met, linked.argmax(axis=1), np.arange(n))
        while True:  # the smallest text that each one is linked with, directly or not
            best = np.where(linked, parent[None, :], n).min(axis=1)
            new = np.minimum(parent, best)
            new = np.minimum(new, new[new])
            if (new == parent).all():
                break
            parent = new
        links = linked @ copies
        found = np.flatnonzero(met)
        return pa.RecordBatch.from_arrays([pa.array([keys[i] for i in found], pa.binary()), pa.array(links[found], pa.int64()),
                                           pa.array([keys[parent[i]] for i in found], pa.binary())], schema=schema)

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, "tile"):
            if (found := compare_tile(tile)) is not None:
                yield found

    return compare_all


def marked(texts: DataFrame, members: DataFrame) -> DataFrame:
    """``texts`` without most of those whose ``row_key`` isn't a ``key`` of ``members``, so that their text needn't be shuffled.

    All members stay. Beyond the greatest table size more of the others do.
    """
    words = min(MOST_WORDS, max(1024, members.count() // 4))
    bits = bit_table(members.select(F.xxhash64("key").alias("shingle")), words)
    slot = F.pmod(F.xxhash64("row_key"), F.lit(words * 64))
    return texts.filter(F.bit_get(F.element_at(bits, F.shiftright(slot, 6).cast("int") + 1), (slot % 64).cast("int")) == 1)


def similar_texts(docs: DataFrame, threshold: float = 0.8, shingle: int = 5, trees: int = 24, levels: int = 10,
                  recall: float = 0.999, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``row_key, doc_id, class_key, class_id, links``.

    ``links`` is the number of other documents that share at least ``threshold`` of the shingles, ``class_id``
    the smallest id of all that are connected by links. Texts with fewer words than a shingle are
    alike if they have the same words. Null texts and texts without words are like no other. Where ids are null
    or repeated, a class takes the smallest id there is. ``row_key`` is a digest of id and text, ``class_key`` the
    smallest one of a class.
    """
    texts = docs.select(row_digest(id_col, text_col).alias("row_key"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    length = prefix_length(trees, levels, threshold, recall)
    signed = written(signatures(texts, trees, length, shingle), "signatures")

    full = signed.filter(F.size("prefixes") > 0)
    classes = written(full.groupBy("set_a", "set_b").agg(
        F.min("row_key").alias("key"), F.count("*").alias("copies"), F.min("doc_id").alias("least_id"),
        F.any_value("prefixes").alias("prefixes")), "classes")

    # Texts under one prefix. Trees often bring the same texts together; the first tree stands for all of them.
    met = classes.select("key", F.posexplode("prefixes").alias("tree", "prefix"))
    groups = (met.groupBy("tree", "prefix").agg(F.count("*").alias("n"), F.sum(F.xxhash64("key").cast("decimal(20,0)")).alias("who"))
                 .filter("n > 1").groupBy("n", "who").agg(F.min(F.struct("tree", "prefix")).alias("g"))
                 .select("n", "g.tree", "g.prefix"))
    parts = F.ceil(F.col("n") / TILE).cast("int")
    members = (met.join(groups, ["tree", "prefix"])
                  .withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("key", F.lit(1)), F.col("parts")).cast("int"))
                  .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                  .select("key", F.struct("tree", F.xxhash64("tree", "prefix", F.least("part", "other"), F.greatest("part", "other")).alias("tile"),
                                          F.when(F.col("part") == F.col("other"), 0).when(F.col("part") < F.col("other"), 1).otherwise(2).alias("side")).alias("m")))
    members = written(members.groupBy("key").agg(F.collect_list("m").alias("tiles")), "members")

    # All joins by row come before the hashing, after which Spark no longer knows how the rows are dealt.
    fetched = (marked(texts, members).join(members, F.col("row_key") == F.col("key")).drop("key")
                     .join(classes.select(F.col("key").alias("row_key"), "copies", "prefixes"), "row_key"))
    compared = (with_shingles(fetched.select("row_key", "text", "copies", "prefixes", "tiles"), shingle)
                     .select("row_key", "shingles", "copies", "prefixes", F.explode("tiles").alias("m"))
                     .select("row_key", "shingles", "copies", "prefixes", "m.*")
                     .repartition("tile").sortWithinPartitions("tile")
                     .mapInArrow(compare(threshold), "row_key binary, links long, parent binary"))
    compared = written(compared, "compared")
    roots = connected(compared.select(F.col("row_key").alias("a"), F.col("parent").alias("b")))
    links = compared.groupBy("row_key").agg(F.sum("links").alias("others"))
    linked = (classes.join(links, F.col("key") == F.col("row_key"), "left").drop("row_key")
                     .join(roots, F.col("key") == F.col("id"), "left")
                     .select("set_a", "set_b", "copies", "least_id", F.coalesce("others", F.lit(0)).alias("others"),
                             F.coalesce("root", "key").alias("root")))
    least = linked.groupBy("root").agg(F.min("least_id").alias("class_id"))
    linked = linked.join(least, "root").select(F.col("set_a").alias("a"), F.col("set_b").alias("b"), "root", "class_id",
                                               (F.col("others") + F.col("copies") - 1).alias("links"))
    same = (F.col("set_a") == F.col("a")) & (F.col("set_b") == F.col("b")) & (F.size("prefixes") > 0)
    return signed.join(linked, same, "left").select(
        "row_key", "doc_id", F.coalesce("root", "row_key").alias("class_key"),
        F.when(F.size("prefixes") > 0, F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, and how many it is linked with."""
    return similar_texts(table(spark, data_dir, "documents")).select("doc_id", "class_id", "links")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each class, that with the smallest id; rows equal in id and text are one."""
    classes = similar_texts(docs, id_col=id_col, text_col=text_col, **options)
    kept = classes.groupBy("class_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    return (docs.withColumn("__row", row_digest(id_col, text_col))
                .join(kept.select(F.col("first.row_key").alias("__row")), "__row")
                .dropDuplicates(["__row"]).select(*[F.col(f"`{c}`") for c in docs.columns]))
