"""Spelling variants against all pairs of words."""

import random

from cartpulse.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def plain(counts, factor=10):
    """Forms by comparing every two words."""
    out = {}
    for w, n in counts.items():
        near = [x for x in counts if one_edit(w, x)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        out[w] = (len(near), best if best and counts[best] >= factor * n else None)
    return out


def test_forms_equal_all_pairs(spark):
    r = random.Random(8)
    words = ["".join(r.choices("aabbbcé", k=r.randint(7, 11))) for _ in range(120)]
    for _ in range(400):  # made-up typos of one to three letters
        w = list(r.choice(words))
        i = r.randrange(len(w))
        w[i:i + r.randint(0, 1)] = r.choice(["", "a", "é", "z"])
        words.append("".join(w))
    counts = {w: r.choice([2, 2, 3, 25, 300]) for w in words if len(w) >= 7}
    rows = [(w, "clash") for w, n in counts.items() for _ in range(n)] + [(None, "x"), ("seldomly", "x"), ("short", "x"), ("short", "x"), ("", "x")]
    got = spelling.spelling_forms(spark.createDataFrame(rows, "word string, root string").repartition(4)).collect()
    want = plain(counts)
    assert {x.word: (x.n_near, x.form) for x in got} == want
    for x in got:
        root = x.word
        while want[root][1]:
            root = want[root][1]
        assert (x.root, x.n, x.form_n) == (root, counts[x.word], counts.get(x.form))
    assert sum(f is not None for _, f in want.values()) > 50


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Étonnante Kitchens kitchens' x1kitchens, Straße_Straßen", "a"), (2, None, "b"), (None, "letters", "c")],
                                 "doc_id int, text string, word string")
    got = sorted(r.word for r in spelling.word_occurrences(docs).collect())
    assert got == sorted(["Étonnante", "kitchens", "kitchens", "kitchens", "straßen", "letters"])
    assert spelling.spelling_forms(spelling.word_occurrences(docs.filter("false"))).collect() == []


def test_pivots_are_the_cheapest_disjoint_grams():
    assert spelling.pivots([0, 1, 2], [5, 1, 9]) == [0, 2]
    assert spelling.pivots([0, 1, 3, 4], [5, 1, 9, 2]) == [1, 3]
