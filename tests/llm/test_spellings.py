"""Spelling variants against a comparison of all words. The words are made up for the test."""

import random
from collections import Counter

import pytest

from ablift.llm import spellings


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(words, least_letters, least_count):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= least_letters and n >= least_count}
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(w, word)]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        out[word] = (form if form and counts[form] >= 2 * n else None, n, len(near))
    for word, (form, n, near) in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        yield word, form, root, n, near, counts.get(form)


@pytest.mark.parametrize("filter_slots", [spellings.FILTER_SLOTS, spellings.PIECE])
def test_groups_equal_a_plain_comparison(spark, monkeypatch, filter_slots):
    if filter_slots == spellings.PIECE:
        monkeypatch.setattr(spellings, "BITS", 64 * 200)  # a filter of several parts
    chance = random.Random(7)
    words = ["".join(chance.choices("abcéÿÀ", k=chance.randint(3, 7))) for _ in range(300)]
    long = "ab" * 100
    words = [w for w in words + [long, long[1:], long[:90] + "c" + long[91:]] for _ in range(int(chance.paretovariate(0.7)) % 500)] + [None, "", "x"] * 5
    chance.shuffle(words)
    got = spellings.group_spellings(spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(3), 4, 2, filter_slots)
    assert sorted(map(tuple, got.collect())) == sorted(plain_groups(words, 4, 2))


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "ÀB-cD\nÉé Ωx 9Z"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spellings.words_of(docs).collect()] == [(1, w) for w in ("Àb", "cd", "Éé", "x", "z")]


def test_no_words(spark):
    assert spellings.group_spellings(spark.createDataFrame([], "word string")).count() == 0
