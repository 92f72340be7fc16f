"""Features of the quality model: weights, repeat marks and long texts."""

import numpy as np
import pytest

from rollrate.llm import quality_model
from rollrate.llm.quality_model import FEATURES, REPEAT, features_of


def weights(text):
    found = np.zeros(FEATURES)
    for features, shares in features_of(text):
        found += np.bincount(features, shares, FEATURES)
    return found


def test_a_text_is_the_mean_of_its_words():
    words = ["cat", "a", "漢字", "naïve", "\ud800x"]
    assert np.allclose(weights(" \n ".join(words)), np.mean([weights(w) for w in words], axis=0))
    assert not weights(None).any() and not weights(" \t").any()


def test_an_equal_neighbour_counts_as_a_repeat():
    found = weights("cat cat cat dog")
    marked = (weights("cat") + weights("dog")) / 4
    marked[REPEAT] += 0.5
    assert np.allclose(found, marked)


@pytest.mark.parametrize("size", [1, 2, 3])
def test_blocks_do_not_change_the_features(monkeypatch, size):
    text = "one two two three three three two one"
    whole = weights(text)
    monkeypatch.setattr(quality_model, "AT_ONCE", size)
    assert np.allclose(weights(text), whole)
