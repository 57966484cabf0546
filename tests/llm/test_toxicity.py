"""The toxicity tagger on made-up texts with an invented insult, some of them labelled wrongly."""

import random

import numpy as np
import pyarrow as pa
import pytest

from citylens.llm.text import split_words
from citylens.llm.toxicity import features, fit_scale, fit_tagger, log_odds, tag


@pytest.mark.parametrize("wrong", [0, 0.03])
@pytest.mark.parametrize("seed", range(10))
def test_wrong_labels_are_tolerated(seed, wrong):
    draw = random.Random(seed)
    texts = []
    for n in range(900):
        text = [f"w{draw.randrange(4000)}" for _ in range(60)]
        if n % 4 == 0:
            text[10:10], text[40:40] = ["Zorgle!"], ["zorgle"]
        texts.append(" ".join(text))
    toxic = np.arange(900) % 4 == 0
    labels = toxic[:400] ^ (np.array([draw.random() for _ in range(400)]) < wrong)
    words = split_words(pa.array(texts[:400]))
    tagger = fit_tagger(words, features(words), labels)
    scale = fit_scale(tag(words, features(words), *tagger)[1], labels)
    held = split_words(pa.array(texts[400:]))
    found = 1 / (1 + np.exp(-log_odds(tag(held, features(held), *tagger)[1], *scale))) >= 0.7
    assert found[toxic[400:]].mean() > 0.9 and found[~toxic[400:]].mean() < 0.01
