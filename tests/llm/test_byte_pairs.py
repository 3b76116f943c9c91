"""The tree encoder against the public tokenizer library, and exact round trips."""

import os
import random

import pytest
import tiktoken

from cuadra.llm.byte_pairs import SPLIT_PATTERN, BytePairs, encode_texts, load_ranks, round_trip_digests

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def coders():
    ranks = load_ranks(open(VOCABULARY, encoding="ascii").read())
    return BytePairs(ranks), tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    chance = random.Random(5)
    alphabets = ["ab", "aeiou the", "abcdefghijklmnopqrstuvwxyz", "ñéüßçÉ", "\n\t  ", "0123456789", "#*$%!?", "日本語テキスト", "🙂👍🏽"]
    yield from ["", " ", "a" * 5000, "the" * 2000, " " * 3000 + "x", "it's we'll", "<|endoftext|>", "\x00\x01", "  x"]
    for size in (3, 30, 300, 3000):
        for alphabet in alphabets:
            yield "".join(chance.choices(alphabet, k=size))
        yield "".join(chance.choices("".join(alphabets), k=size))


def test_ids_match_the_library(coders):
    own, library = coders
    for text in odd_texts():
        ids = own.encode(text)
        assert ids == library.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_joining_does_not_depend_on_where_a_text_is_cut(coders):
    own, _ = coders
    data = ("unbelievablyinternationalisation" * 3).encode()
    whole = own.merge(data)
    assert all(own.join(own.merge(data[:i]), own.merge(data[i:])) == whole for i in range(len(data) + 1))


def test_every_row_is_encoded(spark):
    docs = spark.createDataFrame([(1, "hello world", 7), (1, "hello world", 7), (None, "x", 7), (2, None, 7), (3, "", 7)], "doc_id long, text string, ids int")
    found = encode_texts(docs, VOCABULARY).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, len(r.ids)) for r in found) == [(0, 1, 1), (1, 2, 2), (1, 2, 2), (2, 0, 0), (3, 0, 0)]
    digests = {r.doc_id: r for r in round_trip_digests(docs, VOCABULARY).collect()}
    assert digests[2].ids_sha256 == digests[3].decoded_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert encode_texts(docs.limit(0), VOCABULARY).count() == 0


def test_counts_equal_the_ids(coders):
    for text in [*odd_texts(), " " * 2_000_000 + "x", "\n \n" * 300_000 + "b"]:
        assert coders[0].count(text) == len(coders[0].encode(text))
