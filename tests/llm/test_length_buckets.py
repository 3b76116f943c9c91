"""Bucket lengths against all possible choices, and batches that hold every token once."""

import os
from collections import Counter
from itertools import combinations

import numpy as np

from cuadra.llm import length_buckets as lb
from cuadra.llm.byte_pairs import BytePairs, load_ranks

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_least_padding_of_all_choices():
    random = np.random.default_rng(1)
    for _ in range(20):
        lengths = np.sort(random.choice(np.arange(60), 9, replace=False))
        counts = random.integers(1, 50, 9)
        for k in (1, 3, 9, 12):
            choices = combinations(lengths[:-1].tolist(), min(k, 9) - 1)
            padding = lambda ends: sum(int(c) * (min(e for e in ends if e >= n) - int(n)) for n, c in zip(lengths, counts, strict=True))
            found, least = lb.best_lengths(lengths, counts, k)
            assert least == padding(found) == min(padding([*c, int(lengths[-1])]) for c in choices)


def test_batches_hold_every_token_once(spark):
    sizes = [0, 1, 1, 5, 4096, 4097, 9000, *range(10, 400, 3)]
    texts = [(i, " the" * n) for i, n in enumerate(sizes)] + [(3, " the" * 5), (None, None), (99999, "数据处理与分析" * 5000), (99998, "x\n\n  y's 12  ")]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in texts], "doc_id long, text string, group int, size int")
    found = lb.pack_by_length(docs, VOCABULARY).collect()
    coder = BytePairs(load_ranks(open(VOCABULARY, encoding="ascii").read()))
    expected, tokens, sequences = Counter(), Counter(), {}
    for i, text in texts:
        expected[i] += len(coder.encode(text or ""))
    for r in found:
        tokens[r.doc_id] += r.n_tokens
        sequences.setdefault(r.doc_id, []).append(r.first_token)
        assert r.n_tokens <= r.bucket_length <= lb.LONGEST and r.first_token == r.part * lb.LONGEST
    assert tokens == expected and tokens[5] == 4097 and set(sequences) == set(expected)
    assert len(sequences[99999]) == -(-expected[99999] // lb.LONGEST) > 5  # a text without spaces is split as well
    assert len({(r.bucket_length, r.group, r.batch, r.slot) for r in found}) == len(found)
    batches = Counter((r.bucket_length, r.group, r.batch) for r in found)
    assert all(length * n <= lb.BUDGET for (length, _, _), n in batches.items())


def test_empty_table(spark):
    assert lb.pack_by_length(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0
