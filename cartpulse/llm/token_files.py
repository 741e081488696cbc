"""Token files for training: flat unsigned integers, document offsets, and a manifest that joins them.

Documents are range-sorted, and each partition writes three files of its own:

* ``*.tokens``: the ids of all its documents end to end, little-endian, two bytes each if the
  vocabulary allows it and four otherwise;
* ``*.offsets``: 64-bit positions in that file at which documents start, and one for the end;
* ``*.ids``: the documents' ids as Parquet, in the same order.

The manifest has one row per partition. A running sum over it gives each file its base, so
``base + offset`` is a document's place in the whole corpus. A task that is run again writes
new files; the manifest names only those of the run that succeeded.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartpulse.llm.common import table, work_path, written
from cartpulse.llm.hashing import chunks, cuts, text_bytes

MANIFEST = "part int, tokens string, offsets string, ids string, width int, n_docs long, n_tokens long"
#: Bytes of text that a task encodes at a time, and bytes of distinct pieces that the tokenizer gets at a time.
CHUNK, BLOCK = 1 << 24, 1 << 16
#: Bytes of text that are cut into pieces, and put together from their ids, at a time.
PART = 1 << 20
#: Letters, other visible characters, and first bytes of characters that are never white space (all but
#: four of those beyond ASCII). By byte.
_LETTER = np.array([chr(i).isalpha() and i < 128 for i in range(256)])
_SIGN = np.array([32 < i < 127 for i in range(256)]) & ~_LETTER
_SOLID = _LETTER | _SIGN | np.array([i >= 0xC3 and i not in (0xE1, 0xE2, 0xE3) for i in range(256)])
#: Stands before pieces that don't begin with a space, so that the one before can't run on into them.
_BREAK = b" a\n"


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Where bytes of text can be cut so that a byte-level tokenizer gives the same ids for the pieces.

    It splits before a single space, between a letter and another sign, and around a single line break.
    Cuts that depend on more than the neighbouring bytes are left out.
    """
    cut = np.zeros(len(data), bool)
    if len(data) > 1:
        letter, sign, line = _LETTER[data], _SIGN[data], data == 10
        cut[:-1] = (data[:-1] == 32) & _SOLID[data[1:]]
        cut[1:] |= letter[:-1] & sign[1:]
        seen = letter | sign
        line[1:] &= seen[:-1]
        cut[1:] |= line[1:]
        cut[2:] |= line[1:-1] & seen[2:]
    return cut


def encoder(path: str, end_id: int) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to the ids of all of them, each text's followed by the end id, and how many each has.

    For byte-level tokenizers texts are cut into pieces, and each distinct piece is encoded once.
    Texts with the string of a special token are encoded as a whole, as are all texts of other tokenizers.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = Tokenizer.from_file(path)
    split = tokenizer.pre_tokenizer
    in_pieces = (isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space
                 and tokenizer.normalizer is None)
    special = "|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values())
    vocabulary = tokenizer.get_vocab()
    size = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)  # bytes that each id stands for
    size[list(vocabulary.values())] = [len(token) for token in vocabulary]
    del vocabulary

    def ids(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def has_special(texts: pa.Array) -> np.ndarray:
        if not special:
            return np.zeros(len(texts), bool)
        return pc.match_substring_regex(texts, special).to_numpy(zero_copy_only=False)

    def encode_joined(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces end to end, where each piece's ids begin and end, and whether they fit the piece."""
        parts = [p if p[0] == 32 else _BREAK + p for p in pieces]
        ends = np.cumsum([len(p) for p in parts])
        begins = ends - [len(p) for p in pieces]
        blocks = [0, *(np.flatnonzero(np.diff(ends // BLOCK)) + 1).tolist(), len(parts)]
        found = np.concatenate([ids([b"".join(parts[a:b]).decode()])[0] for a, b in zip(blocks, blocks[1:])])
        places = np.append(0, np.cumsum(size[found]))
        first, last = np.searchsorted(places, begins), np.searchsorted(places, ends)
        fits = places[np.minimum(first, len(found))] == begins
        fits &= (places[np.minimum(last, len(found))] == ends) & (places[-1] == ends[-1])
        return found, first, last, fits

    def cut_up(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """The number of each piece among the distinct ones, how many pieces there are up to each text's end, and those."""
        data, at = text_bytes(texts)
        whole, starts = has_special(texts), []
        for a, b in cuts(texts, PART):
            part = data[at[a]:at[b]]
            cut = piece_starts(part) if in_pieces else np.zeros(len(part), bool)
            for i in a + np.flatnonzero(whole[a:b]):
                cut[at[i] - at[a]:at[i + 1] - at[a]] = False
            cut[(at[a:b] - at[a])[np.diff(at[a:b + 1]) > 0]] = True
            starts.append((np.flatnonzero(cut) + at[a]).astype(np.int32))
        starts = np.concatenate([*starts, np.array([len(data)], np.int32)])
        pieces = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)).dictionary_encode()
        return pieces.indices.to_numpy(), np.searchsorted(starts[:-1], at[1:].astype(np.int32)), pieces.dictionary

    def encode_distinct(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces and the end id, and where each one's ids begin and end; those of the end id come last."""
        symbols, begins = text_bytes(pieces)
        head, second = symbols[begins[:-1]], np.append(symbols, 0)[begins[:-1] + 1]
        joined = (_LETTER | _SIGN)[head] | (head == 32) & _SOLID[second] & (np.diff(begins) > 1)
        joined &= in_pieces & ~has_special(pieces)
        first, last = np.zeros((2, len(pieces) + 1), np.int32)
        known = np.zeros(0, np.uint32)
        if len(some := np.flatnonzero(joined)):
            known, first[some], last[some], joined[some] = encode_joined(pieces.take(pa.array(some)).cast(pa.binary()).to_pylist())
        alone = np.flatnonzero(~joined)
        each = [*ids(pieces.take(pa.array(alone)).to_pylist()), np.array([end_id], np.uint32)]
        alone = np.append(alone, len(pieces))
        last[alone] = len(known) + np.cumsum([len(x) for x in each])
        first[alone] = last[alone] - [len(x) for x in each]
        return np.concatenate([known, *each]), first, last

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        codes, text_ends, pieces = cut_up(texts)
        known, first, last = encode_distinct(pieces)
        codes = np.insert(codes, text_ends, len(pieces))
        text_ends = text_ends + np.arange(1, len(texts) + 1)
        del pieces
        counts = last - first
        out, each, done = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)], 0
        for a, b in cuts(texts, PART):
            some, ends = codes[done:text_ends[b - 1]], text_ends[a:b] - done
            done = text_ends[b - 1]
            n = counts[some]
            sums = np.cumsum(n, dtype=np.int64)
            out.append(known[np.repeat(first[some] - sums + n, n) + np.arange(sums[-1])])
            each.append(np.diff(sums[ends - 1], prepend=0))
        return np.concatenate(out), np.concatenate(each)

    return encode


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str | None = None, end_id: int = 2,
                      order_by: list[Column] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the token files of ``docs`` and return their manifest with each file's ``base``.

    Documents are written in the order of ``order_by``, by default of their id; rows of one id are
    ordered by their text, and null ids come first. Null texts are empty and have only the end id. An
    empty table writes nothing. ``folder`` must be one that all executors reach; by default it is a
    new one in the shared folder. ``tokenizer_path`` must exist on every executor.
    """
    from tokenizers import Tokenizer

    folder = folder or work_path(docs.sparkSession, "tokens")
    width = 2 if max(end_id, Tokenizer.from_file(tokenizer_path).get_vocab_size() - 1) < 1 << 16 else 4
    keys = {f"k{i}": c for i, c in enumerate(order_by or [F.col(id_col), F.xxhash64(text_col)])}
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       *[c.alias(k) for k, c in keys.items()], F.monotonically_increasing_id().alias("row"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        encode, part = encoder(tokenizer_path, end_id), TaskContext.get().partitionId()
        name = f"{root}/{part:06d}-{uuid.uuid4().hex}"
        counts, ids, out = [np.zeros(1, np.int64)], None, None
        for batch in chunks(batches, "text", CHUNK):
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{name}.tokens")
                ids = pq.ParquetWriter(f"{name}.ids", pa.schema([batch.schema.field("doc_id")]), filesystem=store)
            tokens, each = encode(batch.column("text"))
            out.write(tokens.astype(f"<u{width}").tobytes())
            counts.append(each)
            ids.write_batch(batch.select(["doc_id"]))
        if out is not None:
            out.close()
            ids.close()
            ends = np.cumsum(np.concatenate(counts))
            with store.open_output_stream(f"{name}.offsets") as offsets:
                offsets.write(ends.astype("<i8").tobytes())
            yield pa.RecordBatch.from_pylist([{
                "part": part, "tokens": f"{name}.tokens", "offsets": f"{name}.offsets", "ids": f"{name}.ids",
                "width": width, "n_docs": len(ends) - 1, "n_tokens": int(ends[-1])}], schema=_arrow_manifest())

    order = [*keys, "row"]
    files = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
                    .mapInArrow(write, MANIFEST), "manifest")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return (files.withColumn("base", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
                 .withColumn("folder", F.lit(folder)))


def _arrow_manifest() -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in MANIFEST.split(", "))])


def mapped(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file of numbers: memory-mapped where the folder is mounted, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)


def read_token_files(manifest: DataFrame, id_type: str = "long") -> DataFrame:
    """One row per document from its files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the checksum of its ids as
    32-bit integers, so that it doesn't depend on the width in the files.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            store, _ = fs.FileSystem.from_uri(file["folder"])
            tokens = mapped(store, file["tokens"], f"<u{file['width']}")
            offsets = np.asarray(mapped(store, file["offsets"], "<i8"))
            sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(offsets, offsets[1:])]
            ids = pq.read_table(file["ids"], filesystem=store).column(0).combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(file["base"] + offsets[:-1]), pa.array(np.diff(offsets)), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = manifest.repartition(max(1, manifest.sparkSession.sparkContext.defaultParallelism * 4), "part")
    return spread.mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def tokenizer_file() -> str:
    """The tokenizer in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def corpus_tokens(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode all documents in the order of their ids, and return where each lies in the token files."""
    docs = table(spark, data_dir, "documents")
    return read_token_files(write_token_files(docs, tokenizer_path or tokenizer_file()),
                            docs.schema["doc_id"].dataType.simpleString())
