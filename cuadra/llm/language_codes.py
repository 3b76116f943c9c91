"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. One binary classifier for each position of the code
predicts that bit from the n-grams of a text, and the language whose codeword has the least
weighted loss against all bits wins, so that a few wrong bits are outvoted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.sampling import bounded_sample
from cuadra.llm.spans import Block, blocks

#: Lengths in bytes of the n-grams, and the number of buckets that each length is hashed to.
LENGTHS = (2, 3, 4)
BUCKETS = 1 << 14
#: Most languages for which all splits into two groups become bits; beyond, splits are drawn.
EXHAUSTIVE = 5
#: A prediction whose best two codewords are closer than this share of the loss range is ambiguous.
AMBIGUOUS = 0.1

UNKNOWN = "und"

LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint32)


def codewords(n: int) -> np.ndarray:
    """An n x bits matrix of +1 and -1 in which the rows differ in as many places as possible."""
    if n <= EXHAUSTIVE:
        splits = [s for k in range(n - 1) for s in combinations(range(1, n), k)] or [()]
        code = np.ones((n, len(splits)))
        for bit, others in enumerate(splits):
            code[[i for i in range(1, n) if i not in others], bit] = -1
        return code
    bits, random = int(np.ceil(10 * np.log2(n))), np.random.default_rng(n)
    drawn = [np.sign(random.random((n, bits)) - 0.5) for _ in range(50)]
    return max(drawn, key=lambda c: np.min(n * bits * np.eye(n) + (bits - c @ c.T) / 2))


def grams(block: Block) -> Iterator[np.ndarray]:
    """For each n-gram length, the bucket of the n-gram that begins at each byte.

    Upper-case ASCII letters count as lower-case. Bucket 0 of each length is kept for n-grams
    that would reach into the next text.
    """
    data = LOWER_CASE[block.data]
    borders = block.offsets[1:-1]
    for k, n in enumerate(LENGTHS):
        keys = np.zeros(len(data), np.uint32)
        for i in range(min(n, len(data))):
            keys[: len(data) - i] = (keys[: len(data) - i] << np.uint32(8)) | data[i:]
        keys = (keys * np.uint32(2654435761)) >> np.uint32(32 - 14)
        keys[keys == 0] = 1
        for i in range(1, n):
            keys[np.maximum(np.append(borders, len(data)) - i, 0)] = 0
        yield keys.astype(np.int64) + k * BUCKETS


@dataclass
class LanguageModel:
    """The languages, their codewords, how far each bit is trusted, and each bit's n-gram weights."""

    languages: list[str]
    code: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def margins(self, block: Block) -> np.ndarray:
        """For each text and bit, the evidence for +1 over -1: the mean over the text's n-grams, sharpened by their number."""
        total = np.zeros((len(block), self.code.shape[1]))
        full = np.flatnonzero(np.diff(block.offsets))
        if len(full):
            for keys in grams(block):
                total[full] += np.add.reduceat(self.weights[keys], block.offsets[full], axis=0)
        return total / np.sqrt(np.maximum(np.diff(block.offsets), 1))[:, None]

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each row of margins the index of the best language, its score and whether it is ambiguous."""
        losses = np.logaddexp(0, -margins[:, None, :] * self.code[None]) @ self.trust
        best = losses.argmin(1)
        likely = np.exp(losses.min(1, keepdims=True) - losses)
        score = 1 / likely.sum(1)
        ordered = np.sort(losses, 1)
        close = (ordered[:, 1] - ordered[:, 0] < AMBIGUOUS * np.maximum(ordered[:, -1] - ordered[:, 0], 1e-9)) if losses.shape[1] > 1 else np.zeros(len(best), bool)
        return best, score, close


def fit_language_model(labelled: DataFrame, sample: int = 20_000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Fit the bits on about `sample` rows with a text and a language, or return None if there are none.

    N-grams are counted in the tasks. The driver gets one row per language and bucket that occurs,
    whatever the number of texts.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = bounded_sample(known, id_col, sample).select(lang_col, text_col)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, done = batch.column(0).to_pylist(), 0
            for block in blocks(batch.column(1)):
                keys = list(grams(block))
                for i in range(len(block)):
                    total = found.setdefault(langs[done + i], np.zeros(len(LENGTHS) * BUCKETS, np.int64))
                    for k in keys:
                        part = k[block.offsets[i] : block.offsets[i + 1]]
                        total += np.bincount(part, minlength=len(total))
                done += len(block)
        for lang, total in found.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "bucket": used, "n": total[used]})

    counts = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    return _model_from_counts(counts) if len(counts) else None


def _model_from_counts(counts: pd.DataFrame) -> LanguageModel:
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), len(LENGTHS) * BUCKETS))
    table[[languages.index(x) for x in counts["lang"]], counts["bucket"]] = counts["n"]
    table[:, ::BUCKETS] = 0  # n-grams over the end of a text
    share = (table + 0.5) / (table.sum(1, keepdims=True) + 0.5 * table.shape[1])
    code = codewords(len(languages))
    weights = np.zeros((table.shape[1], code.shape[1]), np.float32)
    for bit in range(code.shape[1]):
        yes, no = code[:, bit] > 0, code[:, bit] < 0
        if no.any() and yes.any():
            weights[:, bit] = np.log(share[yes].mean(0)) - np.log(share[no].mean(0))
    weights[::BUCKETS] = 0
    # A bit is trusted by how clearly it separates the languages' own n-grams.
    expected = share @ weights
    trust = np.maximum((expected * code).min(0), 0.01)
    return LanguageModel(languages, code, trust / trust.mean(), weights)


def predict_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, ambiguous) for each row of docs, without a shuffle.

    A text that is NULL or has no letter gets `und` and score 0, as does every text without a
    model. Ids pass through, NULL and repeated ones too; other columns are neither read nor returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            lettered, done = np.array(batch.column(2).to_pylist(), bool), 0
            for block in blocks(batch.column(1)):
                part = lettered[done : done + len(block)]
                if model is None:
                    names, score, close = [UNKNOWN] * len(block), np.zeros(len(block)), np.ones(len(block), bool)
                else:
                    best, score, close = model.decode(model.margins(block))
                    names = [model.languages[i] if ok else UNKNOWN for i, ok in zip(best, part, strict=True)]
                    score, close = np.where(part, score, 0.0), close | ~part
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(block)), pa.array(names, pa.string()), pa.array(score), pa.array(close)], [id_col, "lang_pred", "score", "ambiguous"])
                done += len(block)

    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col, lettered.alias("lettered")).mapInArrow(run, f"`{id_col}` {id_type}, lang_pred string, score double, ambiguous boolean")
