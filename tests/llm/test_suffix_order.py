"""Earlier matches from suffix order against a table of all strings."""

import random

import numpy as np
import pytest

from reviewscope.llm.suffix_order import earlier_matches, suffix_array


def _block(texts):
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(text) for text in texts], dtype=np.int64)


@pytest.mark.parametrize("length", [7, 8, 21, 30, 64])
def test_earlier_matches(length):
    for seed in range(40):
        rng = random.Random(seed)
        base = bytes(rng.choices(b"ab\x00\xff", k=200))
        texts = [(base[rng.randrange(200):][:rng.randrange(150)] + bytes(rng.choices(b"abc", k=rng.randrange(20)))) * rng.choice([1, 1, 3])
                 for _ in range(rng.randrange(1, 8))]
        places, begin = {}, 0
        for text in texts:
            for place in range(len(text) - length + 1):
                places.setdefault(text[place:place + length], []).append(begin + place)
            begin += len(text)
        later, earlier = earlier_matches(*_block(texts), length)
        assert sorted(later.tolist()) == sorted(place for found in places.values() for place in found[1:])
        assert {*later.tolist(), *earlier.tolist()} == {place for found in places.values() if len(found) > 1 for place in found}


def test_suffix_array_is_sorted():
    text = b"the cat sat on the mat, the cat sat on the hat"
    suffixes, shares = suffix_array(*_block([text]), len(text))
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda place: text[place:])
    assert not shares.any()


def test_blocks_without_matches():
    for texts in ([], [b""], [b"", b"short"], [b"one of a kind", b""]):
        later, earlier = earlier_matches(*_block(texts), 8)
        assert len(later) == len(earlier) == 0
