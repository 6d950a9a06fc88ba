"""Spelling variants against a comparison of all words.  All words are made up for the tests."""

import random

from starloom.llm import spelling
from starloom.llm.storage import written


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def _plain(counts, times):
    form, near = {}, {w: [v for v in counts if _near(w, v)] for w in counts}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= times * counts[w]:
            form[w] = best
    out = {}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w)))
    return out


def test_variants_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(3, 6))) for _ in range(250)}
    words |= {"helo", "hello", "helllo", "x" * 300_000, "x" * 300_001, "𝒳ab", "𝒳b"}
    counts = {w: rng.choice([1, 2, 10, 10, 60, 400]) for w in words}
    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == _plain(counts, 5)


def test_words_are_counted_over_whole_texts(spark):
    texts = [("Garden GARDEN garden's", 1), ("gardenÉ-gardené", 2), (None, 3), ("", 4), ("short words 123456", 5), ("y" * 600_000 + " garden garden", 6)]
    counted = spelling.word_counts(spark.createDataFrame(texts, "text string, word int"), "text", least=1)
    assert {r.word: r.n for r in counted.collect()} == {"garden": 5, "gardenÉ": 1, "gardené": 1, "y" * 600_000: 1}
    assert spelling.group_variants(spelling.word_counts(spark.createDataFrame([], "text string"), "text")).count() == 0


def test_the_dictionary_is_never_sent_whole_to_every_worker(spark):
    words = written(spark.createDataFrame([(i, f"word{i}") for i in range(100)], "id long, word string"), "words")
    plan = spelling.near_pairs(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
