"""Spelling variants against all pairs of words.  Texts are made up for the tests."""

import random
import re
import zlib
from collections import Counter

import pytest

from shelfmark.llm import spelling

SCHEMA = "doc_id long, text string, word string, n string, low int"


def _one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, c in enumerate(a) if c != b[i]), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def _expected(n):
    near = {w: [v for v in n if _one_edit(w, v)] for w in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[word] = best if best and n[best] >= 2 * n[word] else None
    out = {}
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, n[word], len(near[word]), n.get(form[word]))
    return out


@pytest.fixture(scope="module")
def vocabulary():
    draw = random.Random(5)
    words = {"aaaaa": 9, "aaaaaa": 30, "aaaaaaa": 70, "aaaaaaaa": 300, "straße": 4, "strasse": 9, "ÿÿÿÿÿ": 3,
             "x" * 3000: 3, "x" * 2999 + "y": 8}
    while len(words) < 700:
        words["".join(draw.choice("abéß"[:draw.randint(2, 4)]) for _ in range(draw.randint(5, 9)))] = draw.randint(3, 60)
    return words


@pytest.mark.parametrize("most", [20_000, 3])
def test_groups_match_all_pairs(spark, vocabulary, most):
    words = spark.createDataFrame([(w, n, "x") for w, n in vocabulary.items()], "word string, n long, form string")
    rows = spelling.group_spellings(words, most=most, bucket_rows=900).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == _expected(vocabulary)
    assert len(rows) == len(vocabulary)


def test_words_are_counted_with_their_typing_errors(spark):
    draw = random.Random(8)
    texts = [(i, " ".join(draw.choice(["Wörter", "ÀLPHAbet", "house", "it’s", "a1bcdef", "淡water"]) for _ in range(40)))
             for i in range(60)]
    texts += [(60, None), (61, ""), (62, "\n"), (None, "house"), (0, texts[0][1])]
    want = Counter()
    for doc_id, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            mark = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if mark % 7 == 0:
                run = run[:mark % len(run)] + run[mark % len(run) + 1:]
            want[run] += len(run) >= 5
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in texts], SCHEMA)
    got = {r.word: r.n for r in spelling.count_words(docs, typo_every=7).collect()}
    assert got == {w: n for w, n in want.items() if n}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    out = spelling.document_spellings(spark, str(tmp_path))
    assert out.columns == ["word", "form", "root", "n", "n_near", "form_n"] and out.isEmpty()
