"""Corpus operators against brute force on small made-up texts, odd rows included."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartpulse.llm import (
    curriculum, decontamination, exact_dedup, main_text, near_duplicates, personal_data, quality_rules, repeated_text,
    token_files, toxicity,
)
from cartpulse.llm.suffix_groups import repeated_windows, suffix_arrays

SCHEMA = "doc_id bigint, text string, source string, text_key string, tree int"
WORDS = [f"w{i}" for i in range(400)] + ["été", "größe"]


def words(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, repeats inside a text, empty and null values, repeated rows."""
    long = words(300, 1)
    near = long.split()
    near[150] = "changed"
    texts = [long, long, " ".join(near), words(250, 2), words(120, 3) + " " + long, "", None, "one two", "one  two", "ab " * 500,
             words(4000, 4), "!!!"]
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, "no id here", None, None, None), rows[3]], SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def sets(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_match_all_pairs(docs, nothing):
    rows = docs.collect()
    got = {(r.doc_id, r.row_key): r for r in near_duplicates.similar_texts(docs).collect()}
    links = {}
    for i, a in enumerate(rows):
        x = sets(a.text)
        links[a.doc_id] = sum(len(x & y) >= 0.8 * len(x | y) for j, b in enumerate(rows) if i != j and (y := sets(b.text)) and x)
    assert {doc: r.links for (doc, _), r in got.items()} == links
    assert {r.class_id for (doc, _), r in got.items() if doc in (0, 1, 2)} == {0}
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 3, 4, 5, 6, 7, 9, 10, 11]
    assert near_duplicates.similar_texts(nothing).count() == 0


def test_long_texts_that_stand_together_are_scored_in_small_slices():
    texts = pa.array(["ab " * 30_000] * 40 + ["short"] * 10_000 + [None])
    parts = toxicity.pieces(texts)
    assert pa.concat_arrays(parts).equals(texts)
    assert max(sum(len(t or "") for t in part.to_pylist()) for part in parts) <= toxicity.CHUNK + 90_000


def test_large_groups_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 7)
    base = words(200, 9).split()
    texts = [" ".join(base[:i] + ["edit"] + base[i + 1:]) for i in range(10, 60)]
    got = near_duplicates.similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {(r.class_id, r.links) for r in got} == {(0, 49)}


def repeated(texts, window):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for i in range(len(d) - window + 1):
            seen[d[i:i + window]] = seen.get(d[i:i + window], 0) + 1
    kept = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - window + 1):
            if seen[d[i:i + window]] > 1:
                gone[i:i + window] = True
        kept.append(bytes(np.frombuffer(d, np.uint8)[~gone]))
    return kept


@pytest.mark.parametrize("most_pieces", [4096, 1])
def test_repeated_passages_match_all_windows(docs, nothing, monkeypatch, most_pieces):
    monkeypatch.setattr(repeated_text, "MOST_PIECES", most_pieces)
    rows = docs.collect()
    want = sorted((str(r.doc_id), k) for r, k in zip(rows, repeated([r.text for r in rows], 400)))
    got = repeated_text.without_repeats(docs).select("doc_id", "kept").collect()
    assert sorted((str(r.doc_id), bytes(r.kept)) for r in got) == want
    assert repeated_text.without_repeats(nothing).count() == 0


def test_repeats_are_found_across_the_ends_of_pieces():
    # Made-up pieces of the greatest length: two pairs share all but one byte, and follow each other in the same order.
    r, size = random.Random(5), repeated_text.LONGEST_PIECE + 400 - 2
    s, t = ("".join(r.choices("abcdefgh", k=size)).encode() for _ in range(2))
    pieces = [b"x" + s, t + b"y", b"w" + s, t + b"z"]
    batch = pa.RecordBatch.from_pydict({"key": [1] * 4, "digest": [0, 1, 2, 3], "bytes": pieces})
    got = [tuple(r.values()) for b in repeated_text.sort_pieces(400)(iter([batch])) for r in b.to_pylist()]
    assert sorted(got) == [(1, 0, 1, size + 1), (1, 1, 0, size), (1, 2, 1, size + 1), (1, 3, 0, size)]


def test_suffix_arrays_match_sorting():
    r = np.random.default_rng(3)
    for _ in range(150):
        parts = [np.append(np.tile(r.integers(1, r.integers(2, 5), r.integers(0, 30)), r.integers(1, 4)), 0).astype(np.uint8)
                 for _ in range(r.integers(1, 5))]
        at = np.cumsum([0] + [len(p) for p in parts])
        order = suffix_arrays(np.concatenate(parts), at)
        want = [a + i for a, p in zip(at, parts) for i in sorted(range(len(p)), key=lambda i, b=p.tobytes(): b[i:])]
        assert list(order) == want
        found = repeated_windows(np.concatenate(parts), at, 3, 200)
        for a, p in zip(at, parts):
            b = p.tobytes()
            for i in range(len(b) - 2):
                assert found[a + i] == any(b[j:j + 3] == b[i:i + 3] for j in range(len(b) - 2) if j != i)


def test_exact_copies_differ_only_in_white_space(docs, nothing):
    got = {r.doc_id: r for r in exact_dedup.exact_groups(docs).collect()}
    assert (got[1].keep_id, got[1].kept, got[0].group_size) == (0, False, 2)
    assert got[8].keep_id == 7 and got[6].keep_id == 5 and got[4].group_size == 1
    assert got[7].text_sha256 == hashlib.sha256(b"one two").hexdigest()
    assert exact_dedup.exact_groups(nothing).count() == 0


def test_decontamination_finds_every_window(spark, docs, nothing):
    passage = docs.filter("doc_id = 3").first().text.split()
    items = spark.createDataFrame([("long", " ".join(passage[20:35])), ("short", "One, TWO"), ("none", None), ("other", words(30, 77))],
                                  "item_id string, text string")
    got = {r.doc_id: r for r in decontamination.contamination(docs, items).collect()}
    assert (got[3].n_hit, list(got[3]["items"])) == (15, ["long"])
    assert (got[7].n_hit, got[8].n_hit, got[0].n_hit, got[6].n_words) == (2, 2, 0, 0)
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in decontamination.decontaminated(docs, items).collect()} == {3, 7, 8}
    assert decontamination.contamination(nothing, items).count() == 0


def test_token_files_round_trip(docs, nothing):
    from tokenizers import Tokenizer
    path = token_files.tokenizer_file()
    tokenizer, start = Tokenizer.from_file(path), 0
    got = token_files.read_token_files(token_files.write_token_files(docs.filter("doc_id IS NOT NULL"), path)).orderBy("start").collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert [r.doc_id for r in got] == sorted(r.doc_id for r in got)
    for r in got:
        ids = np.array([*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(nothing, path)).count() == 0


def test_texts_get_the_ids_of_the_tokenizer_and_each_piece_is_encoded_once(monkeypatch):
    import tokenizers
    path, given = token_files.tokenizer_file(), []
    whole = tokenizers.Tokenizer.from_file(path)

    class Counting:
        from_file = staticmethod(lambda _: Counting())

        def __getattr__(self, name):
            if not name.startswith("encode_batch"):
                return getattr(whole, name)
            return lambda texts, **options: given.extend(texts) or getattr(whole, name)(texts, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", Counting)
    signs = [*" \n\t\r.,!-_'7aé…中\u00a0\u3000\u0085\u2028\x1c\x00\u0301", "  ", "\n\n", "'s", "don't", "École", "word", "<|endoftext|>", "<|", "|>"]
    draw = random.Random(3)
    odd = [None, "", " ", *["".join(draw.choices(signs, k=draw.randrange(1, 14))) for _ in range(3000)]]  # made-up texts
    words = [f"{a}{b}" for a in ("stone", "river", "cloud", "light") for b in ("ly", "ness", "ful", "less")]
    lines = [f"{a}.\n{b}, {a}!  {b}?" for a in words for b in words]
    for texts in (odd, lines):
        given.clear()
        ids, counts = token_files.encoder(path, 2)(pa.array(texts, pa.string()))
        expected = [[*whole.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
        assert counts.tolist() == [len(x) for x in expected]
        assert ids.tolist() == [i for x in expected for i in x]
    assert sum(map(len, given)) < sum(map(len, lines)) / 10


def test_mix_meets_its_targets(spark, nothing):
    sizes = {"a": 3000, "b": 300, "c": 1000, None: 500}
    rows = [(i, words(20, i), s) for s, n in sizes.items() for i in range(n)]
    mixed = curriculum.mix(spark.createDataFrame(rows, "doc_id int, text string, source string"))
    got = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max(F.size("positions")).alias("n"))
    for r in got.collect():
        assert abs(r.taken - r.target) <= 40 and r.n <= 3
    assert curriculum.mix(nothing).count() == 0


def test_personal_data_is_confirmed_by_checksums(spark, nothing):
    # Made-up contact data and numbers for the test.
    text = "Mail a.b@example.org or call +1 (555) 010-9999, card 4539 1488 0343 6467 not 4539 1488 0343 6468, host 10.0.0.256 and 10.0.0.1"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id int, text string")
    got = {r.doc_id: [(s.kind, s.value) for s in r.personal_data] for r in personal_data.find_personal_data(rows).collect()}
    assert got[1] == [("email", "a.b@example.org"), ("phone", "+1 (555) 010-9999"), ("card", "4539 1488 0343 6467"), ("ip", "10.0.0.1")]
    assert got[2] == got[3] == []
    assert personal_data.redact(rows).filter("doc_id = 1").first().text.startswith("Mail <email> or call <phone>, card <card>")


def test_numbers_in_a_list_share_their_context(spark):
    # Made-up numbers for the test.
    numbers = [f"{i}23-45-678{i}" for i in range(1, 7)]
    texts = ["SSN: " + ", ".join(numbers[:5]) + " and " + numbers[5], "SSN " + numbers[0] + " of Ann, " + numbers[1],
             "SSN " + numbers[0] + ". Orders that came in later than this week: " + numbers[1], ", ".join(numbers)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: [s.value for s in r.personal_data] for r in personal_data.find_personal_data(rows).collect()}
    assert got == {0: numbers, 1: numbers[:2], 2: numbers[:1], 3: []}
    assert personal_data.redact(rows).filter("doc_id = 1").first().text == "SSN <national_id> of Ann, <national_id>"


PROSE = "A long sentence about tea, with commas, and many words in it. It goes on, as texts do."


def test_main_text_keeps_parts_of_the_article_whatever_their_names():
    inner = (f"<header class='entry-header'><h1>Tea</h1></header><p>{PROSE}</p><h2 id='search-and-sharing'>Search and sharing</h2>"
             f"<p>{PROSE}</p><section id='related-work'><h2>Related work</h2><p>{PROSE}</p></section>"
             "<div class='share-bar'><ul><li>Send</li><li>Print</li></ul></div>"
             f"<div class='comments'><p>{PROSE}</p></div>")
    want = "\n\n".join(["Tea", PROSE, "Search and sharing", PROSE, "Related work", PROSE])
    assert main_text.main_text(f"<body><article>{inner}</article></body>") == want
    assert main_text.main_text(f"<body><header>Site</header><div class='page has-sidebar'><div>{inner}</div>"
                               "<div class='sidebar'><p>New, new.</p></div></div></body>") == want


def test_main_text_keeps_sections_beside_the_longest():
    page = (f"<body><header>Site</header><div>Skip</div><div><section><h2>One</h2>{f'<p>{PROSE}</p>' * 8}</section>"
            f"<section><h2>Two</h2><p>{PROSE}</p></section><div id='related-work'><h2>Related work</h2><p>{PROSE}</p></div></div>"
            f"<div id='cookie-notice'><p>{PROSE}</p></div></body>")
    assert main_text.main_text(page) == "\n\n".join(["One", *[PROSE] * 8, "Two", PROSE, "Related work", PROSE])


def test_main_text_leaves_the_frame_out():
    page = ("<head><title>x</title></head><body><header>Site</header><nav><a>Home</a></nav><div class='post'><h1>Tea &amp; more</h1>"
            "<p>A long sentence,\n with commas, and <b>words</b>.<p>Another one, which is long enough too.</div>"
            "<div id='comments'><p>Great, great text. I like it a lot, really.</p></div><footer>2026</footer>")
    assert main_text.main_text(page) == ("Tea & more\n\nA long sentence, with commas, and words.\n\n"
                                         "Another one, which is long enough too.")
    assert main_text.main_text(None) == main_text.main_text("<p></p>") == ""


@pytest.mark.parametrize("job,least", [(quality_rules.document_quality, 0.95), (toxicity.document_toxicity, 0.93)])
def test_classifiers_hold_on_unseen_labels(spark, data_root, job, least):
    folder = os.path.join(data_root, "sf0.1")
    label = "quality" if job is quality_rules.document_quality else "toxic"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    right = job(spark, folder).filter("held_out").join(labels, "doc_id").agg(F.avg((F.col("label") == F.col("predicted")).cast("int")))
    assert right.first()[0] >= least


def test_classifiers_without_labels_give_one_score(spark, docs, nothing):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert quality_rules.score_quality(docs, none).select("score").distinct().count() == 1
    scores = docs.select(toxicity.fit_toxicity(docs, none).score(F.col("text")).alias("s")).distinct().collect()
    assert len(scores) == 1 and 0 <= scores[0].s <= 1
