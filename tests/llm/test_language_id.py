"""Languages of very short texts, and the filter's answers against plain sets of n-grams."""

import numpy as np

from patrolstat.llm import language_id

ENGLISH = "a river is a road that moves and I have a boat on it . " * 30
SPANISH = "el agua y el aire son de todos y a la orilla o al valle . " * 30


def learned():
    grams = {lang: np.unique(language_id.text_grams([text])[0]) for lang, text in (("en", ENGLISH), ("es", SPANISH))}
    return language_id.LanguageFilter({lang: own[own != 0].astype(np.int64) for lang, own in grams.items()})


def test_words_of_one_letter_have_a_language():
    texts = ["I", "a b c", "y", "日", "A.", "Ω", "42", " ?! ", "", "❤️", "no letter but ́"]
    languages, scores = learned().predict(texts)
    assert languages[0] == "en" and languages[2] == "es"
    assert [lang == "und" for lang in languages] == [False] * 6 + [True] * 4 + [False]
    assert all(0 <= score <= 1 for score in scores)


def test_masks_hold_every_learned_gram():
    model = learned()
    for k, text in enumerate((ENGLISH, SPANISH)):
        grams = np.unique(language_id.text_grams([text])[0])
        found = None
        for slots in model.slots(grams[grams != 0]):
            found = model.masks[:, slots] if found is None else found & model.masks[:, slots]
        assert model.has(found, k).all()
