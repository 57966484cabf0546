"""Hashes of words and how they depend on what stands around them."""

import pyarrow as pa

from citylens.llm.text import split_words, word_hashes


def hashes(*texts):
    return word_hashes(split_words(pa.array(texts))).tolist()


def test_long_words_hash_alike_wherever_they_stand():
    long = "".join(chr(97 + n * n % 26) for n in range(10000))
    alone = hashes(long)[0]
    assert hashes("a few words before " + long, long + " and behind")[4:6] == [alone, alone]


def test_long_words_with_swapped_blocks_differ():
    one, two = "a" * 4096, "b" * 4096
    assert len({*hashes(one + two, two + one), *hashes(f"x {one}{two} {two}{one}")[1:]}) == 2
