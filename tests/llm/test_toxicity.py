"""Disguises of every kind and their mixtures, read with the letter model of a corpus. The insults are made up for the test."""

import pytest

from patrolstat.llm import toxicity
from patrolstat.sources import read_table
from tests.conftest import folder


@pytest.fixture(scope="module")
def model(spark):
    return toxicity.fit_held_out(*(read_table(spark, folder("sf0.1"), name) for name in ("documents", "labels")))


@pytest.mark.parametrize("disguised", ["1d10t", "i d 1 0 t", "1.d.1.0.t", "l000ser", "lo0oser", "l 0 $ 3 r", "l0$er!", "!d!o+", "idi000t", "1diooo7"])
def test_mixed_disguises_count_as_evidence(model, disguised):
    assert model.score([f"an {disguised} here"])[0] > 0.7 > model.score(["the thonre an of"])[0]


def test_short_and_trailing_disguises_are_read(model):
    restored = lambda text: toxicity.restore_text(text, model.letters)
    assert restored("an a$$ here") == "an ass here"
    assert restored("so b a d now") == "so bad now"
    assert restored("you are a l o s e r") == "you are a loser"
    assert restored("in 1999 or 1 2 3, 50+") == "in 1999 or 1 2 3, 50+"
