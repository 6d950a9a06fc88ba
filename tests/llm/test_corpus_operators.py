"""Each corpus operator against a plain version of itself, on small rows made here.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import decontamination, language, mixing, near_duplicates, quality, scoring, token_counts, token_files, warc
from starloom.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer folder")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 5))) for _ in range(400)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 120))) for _ in range(60)]
    for text in texts[:15]:  # near copies: one word changed, or a line repeated
        parts = text.split(" ")
        parts[rng.randrange(len(parts))] = "new"
        texts += [" ".join(parts), text, text + "\n" + text]
    texts += [None, "", " ", "\n\n", "one", "Two words", "a\tb\x0bc", "... !!", "x " * 3000, "日本語 テキスト", "| # $ %\n| # $ %"]
    return list(enumerate(texts, 1))


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The extra columns bear names that the operators use themselves.
    made = [(i, t, None if i % 7 == 0 else ("en" if i % 2 else "de"), f"s{i % 3}", 1, "x") for i, t in rows]
    return spark.createDataFrame(made, "doc_id long, text string, lang string, source string, n long, hashes string").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def test_quality_measures_match_a_plain_count(docs, rows):
    found = {r.doc_id: r.m for r in docs.select("doc_id", quality.measure(F.col("text")).alias("m")).collect()}
    for i, text in rows:
        words, text = WORD.findall(text or ""), text or ""
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        inside = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(8)} if len(runs) < 500 else set(range(len(words)))
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), len(lines))
        assert tuple(found[i]) == expected, text[:80]


def test_quality_rules_reject_what_differs_from_its_group(spark):
    rng = random.Random(5)
    plain = [" ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 7))) for _ in range(60)) for _ in range(600)]
    odd = [t.replace(" ", "$$$ ") for t in plain[:20]]
    table = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(plain + odd + [None])], "doc_id long, text string, lang string, source string")
    measured = table.withColumn("measures", quality.measure(F.col("text"))).cache()
    judged = quality.apply_rules(measured, quality.thresholds(measured, "measures", "lang", "source"))
    kept = {r.doc_id for r in judged.where("quality.kept").collect()}
    assert kept == set(range(600))


@pytest.mark.parametrize("shingle, least", [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, rows, nothing, shingle, least):
    sets, parent = {}, {i: i for i, _ in rows}
    for i, text in rows:
        words = WORD.findall(_lower(text))
        sets[i] = {tuple(words[k : k + shingle]) for k in range(max(1, len(words) - shingle + 1))} if words else set()

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    rule = near_duplicates.Rule(shingle, least)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.group_documents(docs, rule=rule).collect()}
    assert got == {i: (len(sets[i]), root(i)) for i in sets}
    assert near_duplicates.group_documents(nothing, rule=rule).collect() == []


def test_the_pipeline_drops_copies_with_some_new_text(spark):
    words = [f"w{k}" for k in range(100)]
    texts = [" ".join(words), " ".join(words + [f"new{k}" for k in range(15)]), " ".join(words[::-1])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, table, "").collect()} == {0, 2}


@pytest.mark.parametrize("repeated", [False, True])
def test_the_pipeline_keeps_one_of_each_text_whatever_the_ids(spark, repeated):
    texts = [" ".join(f"{c}{k}" for k in range(30)) for c in "abcde"]
    made = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (7, texts[2]), (3, texts[2]), (None, texts[2]), (8, texts[3])]
    made += [(8, texts[3]), (8, texts[4])] if repeated else []
    table = spark.createDataFrame(made, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, table, "").collect()]
    expected = [(None, texts[0]), (None, texts[1]), (3, texts[2]), (8, texts[3])] + [(8, texts[4])] * repeated
    assert sorted(kept, key=str) == sorted(expected, key=str)


def test_benchmark_passages_are_found_verbatim(spark, docs, rows, nothing):
    source = rows[20][1].split(" ")
    items = [(1, " ".join(rows[9][1].split(" ")[:40])), (2, "Two  WORDS!"), (3, None), (None, "one"), (5, "nowhere to be found"), (6, " ".join(source[2:20]))]
    test = decontamination.read_test_items(spark.createDataFrame(items, "item_id long, text string"))
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    got = {r.doc_id: r.m for r in docs.select("doc_id", decontamination.find_matches(F.col("text"), test).alias("m")).collect()}
    for i, text in rows:
        words, hit, found = word.findall(_lower(text)), set(), set()
        for item, passage in items:
            test_words = word.findall(_lower(passage))
            size = min(13, len(test_words))
            for k in range(len(test_words) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == test_words[k : k + size]:
                        hit.update(range(at, at + size))
                        found.add(item)
        assert (got[i].n_words, got[i].n_hit, set(got[i]["items"])) == (len(words), len(hit), {str(f) for f in found if f}), (text or "")[:80]
    assert nothing.select(decontamination.find_matches(F.col("text"), test)).collect() == []


def test_benchmark_passages_are_found_among_texts_that_break_off():
    passage = [f"w{k}" for k in range(30)]
    cuts = [(a, b) for a in range(0, 18, 2) for b in range(a + 1, 31)] * 3
    random.Random(7).shuffle(cuts)
    test = decontamination.TestItems.of(["1"], pa.array([" ".join(passage)]))
    found = decontamination.match_batch(pa.array([" ".join(passage[a:b]) for a, b in cuts]), [test]).to_pylist()
    expected = [b - a if b - a >= 13 else 0 for a, b in cuts]
    assert [(r["n_hit"], r["longest"]) for r in found] == [(n, n) for n in expected]


def test_language_is_told_on_held_out_texts(spark, nothing):
    rng = random.Random(9)
    syllables = {"aa": ["ka", "ro", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["tion", "ou", "é"]}
    made = [(i, " ".join("".join(rng.choices(syllables[c], k=3)) for _ in range(20)), c) for i, c in enumerate(["aa", "bb", "cc"] * 40)]
    table = spark.createDataFrame([*made, (900, None, "aa"), (901, "12 34", "bb"), (902, "karomi", None)], "doc_id long, text string, lang string")
    model = language.fit(table.where("doc_id < 60 or doc_id >= 900"))
    got = {r.doc_id: (r.lang, r.p) for r in table.select("doc_id", "lang", language.predict(F.col("text"), model).alias("p")).collect()}
    assert all(p.lang == lang for i, (lang, p) in got.items() if 60 <= i < 900)
    assert got[900][1].lang == got[901][1].lang == "und" and got[902][1].lang == "aa"
    assert all(0 <= p.score <= 1 for _, p in got.values())
    assert language.fit(nothing) is None


def test_scores_match_plain_counts_however_the_model_is_sent(spark, docs, rows, nothing, monkeypatch):
    texts = {i: [*WORD.findall(_lower(t)), None] for i, t in rows}
    trained = [words for i, words in texts.items() if i % 5 != 1]
    seen = Counter(w for words in trained for w in words)
    pairs = Counter(pair for words in trained for pair in zip([None, *words], words))
    total = sum(seen.values())
    general = lambda w: (seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))
    in_pairs = sum(n - 1 for n in pairs.values()) / total

    def after(v, w):
        n = pairs[v, w]
        if n < 2:
            return (1 - in_pairs) * general(w)
        return in_pairs * 2 * 2 ** (np.floor(2 * np.log2(n / 2) + 1e-9) / 2) / seen[v]

    assert all(sum(after(v, w) for w in seen) <= 1 for v in [None, *list(seen)[:20]])
    monkeypatch.setattr(scoring, "BITS_PER_ENTRY", 20_000)  # several segments, so large that the filter hardly ever errs
    for listed, shard in [(1 << 20, 64), (5, 2)]:
        monkeypatch.setattr(scoring, "LISTED", listed)
        monkeypatch.setattr(scoring, "SHARD", shard)
        model = scoring.fit(docs.where("doc_id % 5 <> 1"))
        assert model.pairs.segments > 2
        got = {r.doc_id: r.lm for r in scoring.score(docs.select("doc_id", "text"), model).collect()}
        for i, words in texts.items():
            assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(w in seen for w in words))
            assert got[i].base == pytest.approx(sum(np.log10(general(w)) for w in words))
            assert got[i].score == pytest.approx(sum(np.log10(after(v, w)) for v, w in zip([None, *words], words)))
    empty = scoring.score(docs.select("doc_id", "text"), scoring.fit(nothing)).select("lm.*")
    assert [tuple(r) for r in empty.select("n_known", "base", "score").distinct().collect()] == [(0, 0.0, 0.0)]
    assert scoring.score(nothing, model).count() == 0


def _targets(spark, shares):
    return {name: spark.createDataFrame(list(of.items()), "value string, share double") for name, of in shares.items()}


def test_raking_meets_every_margin(spark):
    totals = np.random.default_rng(1).integers(1, 100, (3, 2, 4))
    targets = [[0.5, 0.3, 0.2], [0.6, 0.4], [0.1, 0.2, 0.3, 0.4]]
    cells = spark.createDataFrame([(*map(str, at), int(n)) for at, n in np.ndenumerate(totals)], "a string, b string, c string, n long")
    tables = _targets(spark, {k: {str(i): x for i, x in enumerate(t)} for k, t in zip("abc", targets)})
    fitted = np.zeros(totals.shape)
    for r in mixing.rake(cells, tables).collect():
        fitted[int(r.a), int(r.b), int(r.c)] = r.n * r.weight / totals.sum()
    for axis, target in enumerate(targets):
        assert fitted.sum(tuple({0, 1, 2} - {axis})) == pytest.approx(np.array(target))


def test_archives_give_back_every_page_and_repeat_exactly(spark):
    long = "<p>" + "é" * 700
    pages = [(1, "http://a/ b\r\n", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", ""), (9, "u", long), (9, "u", long)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    sums = []
    for parts in (1, 4):
        path = scratch_path(spark, "archives")
        warc.write_archives(table.repartition(parts), path, file_bytes=1500)
        sums.append(sorted(r.sha1 for r in spark.read.parquet(f"{path}/_manifest").collect()))
        got = sorted(((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_archives(spark, path).collect()), key=str)
        sha = lambda t: hashlib.sha1(t.encode()).hexdigest()
        expected = [(i, 1403, sha(long), "revisit", 9) for i in (1, 2, 9)] + [(9, 1403, sha(long), "response", None)]
        expected += [(i, 5, sha("short"), "response", None) for i in (3, 4)] + [(i, 0, sha(""), "response", None) for i in (0, 5)]
        assert got == sorted(expected, key=str)
    assert sums[0] == sums[1] and len(sums[0]) > 1


@needs_tokenizers
@pytest.mark.parametrize("frequent_share", [2.0**-20, 0.002, 1.0])
def test_pieces_are_counted_as_the_library_encodes_them(spark, rows, frequent_share):
    import sentencepiece

    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library, rng = sentencepiece.SentencePieceProcessor(model_file=model), random.Random(2)
    texts = [t for _, t in rows] + ["".join(rng.choices(" \n\tabcé▁.<s>", k=rng.randint(0, 30))) for _ in range(2000)]
    table = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)] + [(None, 1, "ab"), (None, 1, "ab")], "id long, row long, text string")
    got = token_counts.count_tokens(table, "text", model, frequent_share)
    assert got.columns == ["id", "row", "n_tokens"]
    counts = [(r.id, r.n_tokens) for r in got.collect()]
    assert sorted(c for c in counts if c[0] is not None) == [(i, len(library.encode(t or ""))) for i, t in enumerate(texts)]
    assert [n for i, n in counts if i is None] == [len(library.encode("ab"))] * 2
    assert token_counts.count_tokens(table.limit(0), "text", model, frequent_share).count() == 0


@needs_tokenizers
def test_token_files_hold_the_ids_of_the_library(spark, docs, rows):
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library, rng = Tokenizer.from_file(file), random.Random(4)
    texts = [t for _, t in rows] + ["".join(rng.choices(" '\n\tsatrevlmd1!é", k=rng.randint(0, 30))) for _ in range(2000)] + ["a <|endoftext|> b"]
    encode = lambda t: [*library.encode(t or "", add_special_tokens=False).ids, 2]
    assert token_files.encode_batch(pa.array(texts[:-1]), file, 2).to_pylist() == [encode(t) for t in texts[:-1]]
    assert token_files.encode_batch(pa.array(texts[-1:]), file, 2).to_pylist() == [encode(texts[-1])]

    path, start = scratch_path(spark, "tokens"), 0
    token_files.write_token_files(docs, path, file, 2, carry=("lang",))
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(spark, path).collect()}
    for i, text in rows:
        ids = encode(text)
        assert got[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
