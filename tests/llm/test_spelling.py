"""Spelling variants against all pairs of a small vocabulary."""

import random
import re
from collections import Counter

import pytest

from rillet.llm import filters, spelling


def near(a, b):
    """One letter inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(texts):
    """word -> (form, root, n, n_near, form_n), by comparing all words."""
    low = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(low)))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    found = {}
    for w, n in counts.items():
        others = sorted((-counts[x], x) for x in counts if near(w, x))
        form = others[0][1] if others and -others[0][0] >= 5 * n else None
        found[w] = (form, n, len(others), counts.get(form))
    def root(w):
        return root(found[w][0]) if found[w][0] else w
    return {w: (f, root(w), n, k, m) for w, (f, n, k, m) in found.items()}


@pytest.fixture(scope="module")
def texts():
    # Made-up words with misspellings, accents, repeated letters and very long ones.
    rng = random.Random(5)
    base = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(5, 9))) for _ in range(40)]
    base += ["aaaaaaa", "x" * 3000, "x" * 2999, "Größere", "GRÖSSERE", "naïveté"]
    words = []
    for i, word in enumerate(base):
        words += [word] * rng.choice([5, 6, 30, 160, 900] if len(word) < 99 else [5, 25])
        for _ in range(6):
            at = rng.randrange(len(word))
            new = rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice("abcdeéÿ") + word[at:],
                              word[:at] + rng.choice("abcdeéÿ") + word[at + 1:]])
            words += [new] * rng.choice([4, 5, 6, 31])
    words += ["lettera"] * 5 + ["letterab"] * 30 + ["letterabc"] * 200  # one leads to the next
    rng.shuffle(words)
    return [" ".join(words[i::50]) for i in range(50)] + [None, "", "12 34", "one,two"]


def test_variants_equal_comparison_of_all_words(spark, texts):
    table = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, n string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(table).collect()}
    expected = variants(texts)
    assert got == expected
    assert any(f and r != f for f, r, *_ in expected.values())
    assert spelling.spelling_variants(table.where("false")).count() == 0


def test_a_full_filter_loses_nothing(spark, texts, monkeypatch):
    monkeypatch.setattr(filters, "MOST_BLOCKS", 4)
    words = spelling.word_counts(spark.createDataFrame([(t,) for t in texts], "text string"))
    known = [r.word for r in words.collect()]
    pairs = [tuple(r) for r in spelling.near_words(words.where("length(word) < 99")).collect()]
    known = [w for w in known if len(w) < 99]
    assert sorted(pairs) == sorted((a, b) for a in known for b in known if near(a, b))
