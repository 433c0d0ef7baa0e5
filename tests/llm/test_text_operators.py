"""Text operators against brute force, on small texts made up for the tests.

Every table has odd rows: null and empty texts, repeated rows, null ids and
extra columns.
"""

import os
import random
import re

import numpy as np
import pytest

from shelfmark.llm import licenses, merge_dropout, minhash, mixing, quality, sharding, substrings, token_counts

SCHEMA = "doc_id long, text string, source string, size long, bucket string"


def _frame(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 3}", 1, "x") for i, t in texts], schema)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = ["anber", "the", "of", "Mit", "lich", "été", "naïve", "rock", "sand", "tide", "wind", "a", "😀"]
    base = [" ".join(draw.choice(words) + str(draw.randrange(40)) for _ in range(draw.randrange(1, 90)))
            for _ in range(60)]
    near = [t.replace(t.split()[-1], "edited") for t in base[:25]]
    joined = [base[i] + "\n" + base[i + 1][20:] for i in range(10)]
    odd = ["", None, " ", "one two", "one two", "ONE  two", "\n\n", "x" * 300, "é" * 120, "é" * 90]
    return list(enumerate(base + near + joined + base[:5] + odd))


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = {}
    for i, text in texts:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    root[i] = min(root[i], root[j])
    got = minhash.near_duplicates(_frame(spark, [*texts, (None, "one two")])).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {
        i: (len(sets[i]), root[i]) for i in sets}
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]


def test_repeats_match_brute_force(spark, texts):
    first = {}
    for i, text in texts:
        data = (text or "").encode()
        for p in range(len(data) - 49):
            first.setdefault(data[p:p + 50], i)
    rows = {r.doc_id: r for r in substrings.remove_repeats(_frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in texts:
        data = (text or "").encode()
        gone = {q for p in range(len(data) - 49) if first[data[p:p + 50]] < i for q in range(p, p + 50)}
        assert bytes(rows[i].kept) == bytes(b for p, b in enumerate(data) if p not in gone)
        assert sum(rows[i].removed[1::2]) - sum(rows[i].removed[::2]) == len(gone)


def test_token_counts_match_the_tokenizer(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = token_counts.load_tokenizer(file.read())
    more = [(900, "a\xa0  b   c"), (901, "x<|endoftext|>y  "), (902, "it's  'll\t\tdo\r\n \x1c !")]
    for r in token_counts.count_tokens(_frame(spark, texts + more), path, limit=20).collect():
        text = dict(texts + more)[r.doc_id] or ""
        assert r.n_tokens == len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.over_limit) == (len(text.encode()), r.n_tokens > 20)


def _merge_one_by_one(encoder, word, key):
    """The symbols of a word after trying its merges in order, each time looking through them all."""
    now, aside, attempt = [int(s) for s in word], set(), 0
    parts = [(i,) for i in range(len(now))]
    while True:
        waiting = [(encoder.orders[pair], i) for i, pair in enumerate(zip(now, now[1:]))
                   if pair in encoder.orders and (parts[i], parts[i + 1]) not in aside]
        if not waiting:
            return now
        _, i = min(waiting)
        skip = bool(encoder.skipped(np.array([key]), attempt)[0])
        attempt += 1
        if skip:
            aside.add((parts[i], parts[i + 1]))
            continue
        piece = int(encoder.merged[encoder.orders[now[i], now[i + 1]]])
        now[i:i + 2] = [piece if piece >= 0 else encoder.tied[now[i], now[i + 1]]]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]


def test_merge_dropout_decodes_and_varies(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    plain, varied = merge_dropout.MergeDropout(model, 0.0), merge_dropout.MergeDropout(model, 0.3)
    library = merge_dropout.SentencePieceProcessor(model_proto=model)
    some = [t or "" for _, t in texts] + ["  two  spaces ", "ab" * 200, " " * 40 + "deep", "x" + " " * 90, "a   b" * 30]
    assert all(plain.encode(t, 5).tolist() == library.encode(t) for t in some)
    for text in [*some, "mark ▁ and \0 ▁\0"]:
        assert varied.decode(varied.encode(text, 5)) == text
    assert len({tuple(varied.encode(some[0], k).tolist()) for k in range(4)}) > 1
    words = sorted({f" {w}" for text in some for w in text.split() if len(w) < 60} | {"     ", "  a"}, key=len)
    keys = np.arange(len(words), dtype=np.uint64) * np.uint64(77)
    symbols = np.full((max(map(len, words)), len(words)), -1, np.int32)
    for i, word in enumerate(words):
        symbols[:len(word), i] = varied.characters[[ord(c) for c in word]]
    merged = varied.merge_words(symbols, keys)
    for i, word in enumerate(words):
        alone = _merge_one_by_one(varied, symbols[:len(word), i], keys[i])
        for got in (merged[:len(word), i], varied.merge_long(symbols[:len(word), i], keys[i])):
            assert [int(s) for s in got if s != merge_dropout._GONE] == alone
    rows = merge_dropout.encode_texts(_frame(spark, texts), path).collect()
    assert len(rows) == len(texts) and all(r.lossless and r.n_tokens == len(r.token_ids) for r in rows)


def test_merge_dropout_varies_every_occurrence(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    varied = merge_dropout.MergeDropout(model)
    cuts = {tuple(varied.encode("international", k).tolist()) for k in range(2000)}
    assert len(cuts) > 20
    plain = merge_dropout.MergeDropout(model, 0.0).encode("international").tolist()
    tries = len("▁international") - len(plain)  # without skips every try merges two pieces
    same = sum(varied.encode("international", k).tolist() == plain for k in range(4000)) / 4000
    assert same > 0.9 ** tries - 0.03
    text = "the international library of the northern towns " * 20
    whole = varied.encode(text, 1).tolist()
    together = varied.encode_all(["other", text, text], [(0, 0), (1, 0), (2, 0)])
    assert together[1].tolist() == whole != together[2].tolist()
    for window in (7, 100):  # long texts are cut between words, and still decode
        monkeypatch.setattr(merge_dropout, "_WINDOW", window)
        for odd in (text, "a" * 300, "a  " * 50, " " * 50, "é 😀" * 40):
            assert varied.decode(varied.encode(odd, 1)) == odd
    docs = spark.createDataFrame([(1, text, n) for n in range(3)], "doc_id long, text string, reading long")
    assert len({tuple(r.token_ids) for r in merge_dropout.encode_texts(docs, path).collect()}) == 3
    mixed = mixing.mix_documents(spark, spark.createDataFrame(
        [(i, text, "large" if i else "small") for i in range(9)], "doc_id long, text string, source string"), "")
    read = merge_dropout.encode_texts(mixed, path).where("doc_id = 0").collect()
    assert len(read) == len({tuple(r.token_ids) for r in read}) == 2


def test_license_places_match_word_search(spark):
    given = [
        "", None, "MIT License, mit-license; the MIT licensed", "CC BY 4.0 and cc by-nc 4.0",
        "SPDX-License-Identifier: Apache-2.0", "Licensed under the GNU General Public License, version 3.",
        "gnu general public licenseé", "cc by cc by mit license mit license",
    ]
    rows = {r.doc_id: r for r in licenses.detect_licenses(_frame(spark, list(enumerate(given)))).collect()}
    for i, text in enumerate(given):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(k, label) for phrase, label in licenses.BASE_PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
    assert rows[4].labels == "apache-2.0" and rows[4].score == 1.0
    assert rows[5].labels == "gpl,gpl-3.0"  # the longer title suppresses the shorter one


def _example(pattern, full):
    """A text that a rule's pattern matches: with its optional parts, or without."""
    while "(?:" in pattern:
        pattern = re.sub(r"\(\?:([^()]*)\)(\??)",
                         lambda m: "" if m[2] and not full else m[1].split("|")[0 if full else -1], pattern)
    return re.sub(r"(.)\?", r"\1" if full else "", pattern.replace("[sc]", "s").replace("[a-z]*", ""))


def test_every_license_rule_finds_its_text(spark):
    rules = licenses.signature_rules()
    given = [(label, _example(pattern, full)) for _, label, _, pattern, _ in rules for full in (True, False)]
    rows = licenses.detect_licenses(_frame(spark, [(i, t) for i, (_, t) in enumerate(given)])).collect()
    found = {r.doc_id: r.labels.split(",") for r in rows}
    assert [(label, text, found[i]) for i, (label, text) in enumerate(given) if label not in found[i]] == []


def test_common_license_notices(spark):
    given = {
        "SPDX-License-Identifier: MIT": "mit", "It is GPLv3.": "gpl-3.0", "uses LGPLv2.1 code": "lgpl-2.1",
        "released under GPL v3": "gpl-3.0", "a BSD license": "bsd", "SPDX-License-Identifier: 0BSD": "0bsd",
        "SPDX-License-Identifier: GFDL-1.3": "gfdl-1.3", "Released under the MIT.": "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software": "mit",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted": "bsd",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted": "isc",
        "Wir fahren mit dem Zug": "",
    }
    rows = licenses.detect_licenses(_frame(spark, list(enumerate(given)))).collect()
    assert [r.labels for r in sorted(rows, key=lambda r: r.doc_id)] == list(given.values())


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = spark.createDataFrame([(i, i // 4 if i < 400 else None) for i in range(1003)], "doc_id long, link long")
    placed = sharding.balanced_shards(rows, 10).toPandas()
    sizes = placed.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert len(placed) == 1003 and sizes["count"].min() >= 100 and sizes["count"].max() <= 101
    assert (sizes["max"] == sizes["count"] - 1).all() and (sizes["nunique"] == sizes["count"]).all()
    assert (placed.groupby("link").shard.nunique() == 1).mean() > 0.9
    large = spark.createDataFrame([(i, 1) for i in range(300)], "doc_id long, link long")
    assert balanced(sharding.balanced_shards(large, 7).toPandas().groupby("shard").size())
    assert sharding.balanced_shards(rows.limit(0), 3).count() == 0


def balanced(sizes):
    return sizes.max() - sizes.min() <= 1


def test_mixture_reads_all_and_meets_weights(spark):
    rows = [(i, "w " * 20, "large" if i < 900 else "small" if i < 1000 else None) for i in range(1010)]
    docs = spark.createDataFrame([*rows, (5000, None, "empty")], "doc_id long, text string, source string")
    read = mixing.mixing_schedule(docs, max_repeats=4.0, block_words=500).toPandas()
    assert read.doc_id.nunique() == 1011 and not read.duplicated(["doc_id", "pass"]).any()
    words = read.groupby("source").n_words.sum() / read.n_words.sum()
    assert (words - read.groupby("source").weight.first()).abs().max() < 0.01
    assert read.groupby("doc_id").size().max() == 4
    blocks = read.groupby("block").place.agg(["count", "max"])
    assert (blocks["max"] == blocks["count"] - 1).all()
    even = mixing.mixing_exponent([0.9, 0.1], target_entropy=0.5)
    assert abs(mixing.entropy(mixing.tempered([0.9, 0.1], even)) - 0.5) < 1e-9


def test_mixture_reads_documents_without_an_id(spark):
    docs = _frame(spark, [(1, "a b"), (None, "c d"), (None, "c d"), (None, "e f"), (0, "g h")])
    read = mixing.mix_documents(spark, docs, "").collect()
    assert {r.text for r in read} == {"a b", "c d", "e f", "g h"}
    assert sum(r.text == "c d" for r in read) >= 2 and len({r.reading for r in read}) == len(read)


def test_mixture_of_very_many_sources(spark):
    docs = spark.range(100_200).selectExpr("id as doc_id", "'a b' as text", "concat('site', id) as source")
    assert mixing.mixing_schedule(docs).count() == 100_200


def test_mixture_meets_a_target_entropy(spark):
    docs = _frame(spark, [(3 * i + (i % 10 == 0), "a b") for i in range(200)])
    weights = [r.weight for r in mixing.mixing_schedule(docs, None, 0.5).select("source", "weight").distinct().collect()]
    assert abs(mixing.entropy(weights) - 0.5) < 1e-6


def test_mixture_counts_words_without_spaces(spark):
    given = {"one two\n three \n": 3, "图书馆今天开放": 7, '{"a":1,"b":[2,3]}' * 12: 17, " \n": 0, "ab 图书 cd": 4}
    rows = mixing.mixing_schedule(_frame(spark, list(enumerate(given)))).where("pass = 0").collect()
    assert [r.n_words for r in sorted(rows, key=lambda r: r.doc_id)] == list(given.values())


def test_quality_separates_held_out_documents(spark):
    draw = random.Random(5)
    words = ["rock", "sand", "tide", "wind", "of", "the", "a", "under", "moves"]

    def text(good):
        lines = [" ".join(draw.choices(words, k=12)) for _ in range(draw.randrange(1, 6))]
        return "\n".join(s if good else " ".join(w.upper() + "%%" for w in s.split()) for s in lines)

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(300)]
    docs = _frame(spark, [(i, t) for i, t, _ in rows] + [(900, ""), (901, None), (None, "a")])
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(7, None)], "doc_id long, quality int")
    field = quality.fit_quality(docs, labels)
    got = {r.doc_id: r for r in quality.score_quality(docs, field).collect()}
    assert len(got) == 303 and all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[i].predicted == q for i, _, q in rows) >= 295
    assert got[900].score == got[901].score
    assert quality.fit_quality(docs, labels.limit(0)).stay == 0.0


def test_empty_tables(spark):
    none = _frame(spark, [(1, "a")]).limit(0)
    assert minhash.near_duplicates(none).count() == 0
    assert substrings.remove_repeats(none).count() == 0
    assert licenses.detect_licenses(none).count() == 0
    assert mixing.mixing_schedule(none).count() == 0
