"""Language identification of short texts, made up for these tests."""

import numpy as np
import pyarrow as pa

from pulsegrid.llm import language_id
from pulsegrid.llm.text import text_slices


def probabilities(network, texts):
    return np.concatenate([language_id.pooled(network, data, ends) for _, data, ends in text_slices(pa.array(texts))])


def test_short_texts_are_learnt_and_read_alone():
    short, long = ["der hund und die katze", "das ist nicht wahr"], ["the dog and the cat are in the house with the others " * 3]
    network = language_id.fit(pa.array((short + long) * 20), ["de", "de", "en"] * 20)
    alone = np.concatenate([probabilities(network, [x]) for x in short + long])
    assert alone.argmax(1).tolist() == [0, 0, 1]
    for others in (["zzzz" * 40], long, ["\u4e2d" * 50]):
        beside = probabilities(network, [x for text in short + long for x in (text, *others)])[::2]
        assert np.allclose(alone, beside, atol=1e-5)
