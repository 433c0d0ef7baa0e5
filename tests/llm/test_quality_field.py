"""The line field against every possible labelling, and its bounds on long texts."""

from itertools import product

import numpy as np
import pytest

from shelfmark.llm import quality, token_counts


def test_chances_equal_the_sum_over_all_labellings():
    draw = np.random.default_rng(2)
    per_text, stay = np.array([1, 5, 3]), 0.8
    inputs, weights = draw.normal(size=(9, 4)), draw.normal(size=4)
    got = quality.LineField(weights, stay).good_lines(inputs, per_text)
    at = 0
    for n in per_text:
        evidence, total, good = inputs[at:at + n] @ weights, 0.0, np.zeros(n)
        for labels in product((0, 1), repeat=n):
            same = sum(a == b for a, b in zip(labels, labels[1:]))
            chance = np.exp(np.dot(labels, evidence) + stay * same)
            total += chance
            good += chance * np.array(labels)
        assert got[at:at + n] == pytest.approx(good / total)
        at += n


def test_training_takes_a_bounded_window_of_a_long_text():
    lines = np.arange(50).reshape(-1, 1)
    for text in (b"a long text", b"another one", b""):
        some = quality.line_window(lines, np.frombuffer(text, np.uint8), 20)[:, 0]
        assert len(some) == 20 and (np.diff(some) == 1).all()
    assert len(quality.line_window(lines, np.zeros(3, np.uint8), 50)) == 50
    assert len(quality.line_window(lines[:1], np.zeros(0, np.uint8), 20)) == 1


def test_long_pieces_are_counted_but_not_held():
    from tokenizers import Tokenizer, models

    lengths = token_counts.TokenLengths(Tokenizer(models.WordLevel({"?": 0}, unk_token="?")), {})
    assert lengths.of_text("short " + "x" * 500) == 2
    assert set(lengths) == {"short"}
