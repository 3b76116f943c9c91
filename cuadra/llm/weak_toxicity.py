"""Toxicity by weak supervision.

Many weak voters, each a word of a lexicon or a pattern of word beginnings, vote on a sample of
texts. A generative model estimates how often each voter fires on toxic and on clean texts and
how strongly voters fire together beyond that, and gives every sampled text a probability. A
linear classifier learns these probabilities and scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.sampling import labelled_texts
from cuadra.llm.spans import BYTE_VALUES, Block, blocks, range_hash, rolling_prefix

#: A term is a whole word (0) or the first so many bytes of a longer one, in lower case.
LEXICON, PATTERNS = 0, (5, 7)
BUCKETS = 1 << 18
#: Most terms that vote. A voter must be so many times likelier in toxic texts, and its evidence
#: (toxic texts that hold it, times the logarithm of that ratio) must be beyond chance.
VOTERS, LIFT, EVIDENCE = 400, 8.0, 15.0
#: How much a voter's silence counts beside its vote: a text in one language can't hold another's words.
SILENCE = 0.5
#: Penalty on the classifier's squared weights.
PENALTY = 0.1

LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IS_LETTER = np.zeros(256, bool)
IS_LETTER[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
IS_LETTER[128:] = True


def terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The texts and hashed terms of all words, a word being a run of letters."""
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = IS_LETTER[block.data]
    border = np.zeros(len(block.data) + 1, bool)
    border[block.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    prefix = rolling_prefix(BYTE_VALUES[LOWER_CASE[block.data]])
    text, found = block.text_of(starts), [(starts, ends, LEXICON)]
    for n in PATTERNS:
        long = ends - starts > n
        found.append((starts[long], starts[long] + n, n))
    hashed = [(range_hash(prefix, a, b) + np.uint64(kind)) % np.uint64(BUCKETS) for a, b, kind in found]
    return np.concatenate([text, *(text[ends - starts > n] for n in PATTERNS)]), np.concatenate(hashed).astype(np.int64)


def held(block: Block, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a text and a chosen term that it holds, once each; place gives a term's number or -1."""
    text, term = terms(block)
    number = place[term]
    pairs = np.unique(text[number >= 0] * len(place) + number[number >= 0])
    return pairs // len(place), pairs % len(place)


def label_model(votes: np.ndarray, seen_toxic: np.ndarray, seen_clean: np.ndarray, prior: float, steps: int = 50) -> np.ndarray:
    """The probability of each text being toxic, from a texts x voters matrix of votes.

    Expectation and maximisation alternate between the texts' probabilities and each voter's
    rates on toxic and clean texts. The rates seen at the choice of the voters count as much as
    the votes, which keeps the largest language from taking the toxic class for itself. Voters
    that agree with others more than these rates explain share their weight, so that one word
    counted in several forms is not several witnesses.
    """
    votes, held = votes.astype(np.float64), len(votes)
    toxic, clean, weight = seen_toxic, seen_clean, np.ones(votes.shape[1])
    likely = np.full(held, prior)
    for step in range(steps):
        fired, silent = np.log(toxic / clean), np.log((1 - toxic) / (1 - clean))
        silent *= SILENCE
        odds = np.log(prior / (1 - prior)) + votes @ (weight * (fired - silent)) + (weight * silent).sum()
        before, likely = likely, 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if step > 5 and np.abs(before - likely).max() < 1e-4:
            break
        n_toxic = likely.sum()
        toxic = (likely @ votes + held * prior * seen_toxic) / (n_toxic + held * prior)
        clean = ((1 - likely) @ votes + held * (1 - prior) * seen_clean) / (held - n_toxic + held * (1 - prior))
        if step in (0, 5):
            rest = votes - np.outer(likely, toxic) - np.outer(1 - likely, clean)
            spread = np.sqrt((rest**2).sum(0)) + 1e-9
            weight = 1 / (np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1) ** 2).sum(0)
    return likely


def fit_linear(votes: np.ndarray, target: np.ndarray, steps: int = 30) -> tuple[np.ndarray, float]:
    """Weights of the terms and a bias, by logistic loss against the texts' probabilities (Newton's method)."""
    rows = np.hstack([votes.astype(np.float64), np.ones((len(votes), 1))])
    penalty = np.append(np.full(votes.shape[1], PENALTY), 1e-6)
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + np.diag(penalty)
        step = np.linalg.solve(curve, rows.T @ (target - chance) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-5:
            break
    return weights[:-1], float(weights[-1])


@dataclass
class ToxicityModel:
    """Which hashed terms count, with what weight."""

    place: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, block: Block) -> np.ndarray:
        text, term = held(block, self.place)
        return 1 / (1 + np.exp(-np.clip(self.bias + np.bincount(text, self.weights[term], len(block)), -30, 30)))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, sample: int = 20_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel | None:
    """Find voters, model their votes and fit the classifier on about `sample` labelled documents.

    Labels serve to find terms that are likelier in toxic texts; the classifier itself learns
    from the votes. The driver gets the chosen terms and, for each sampled text, which of them it
    holds. Returns None where no document is labelled or no term tells toxic texts apart.
    """
    rows = labelled_texts(docs, labels, label_col, sample, id_col, text_col).select(text_col, "label")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS + 1), np.int64)
        for batch in batches:
            toxic, done = np.array(batch.column(1)) > 0, 0
            for block in blocks(batch.column(0)):
                text, term = held(block, np.arange(BUCKETS))
                for kind in (0, 1):
                    part = toxic[done : done + len(block)] == kind
                    total[kind] += np.bincount(term[part[text]], minlength=BUCKETS + 1)
                    total[kind, BUCKETS] += part.sum()
                done += len(block)
        used = np.flatnonzero(total.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[:, used])], ["term", "clean", "toxic"])

    counts = rows.mapInArrow(count, "term long, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    sizes = counts.where(F.col("term") == BUCKETS).first()
    if not sizes or not sizes["toxic"] or not sizes["clean"]:
        return None
    in_toxic, in_clean = (F.col("toxic") + 0.5) / (sizes["toxic"] + 1), (F.col("clean") + 0.5) / (sizes["clean"] + 1)
    rated = counts.where(F.col("term") < BUCKETS).select("term", in_toxic.alias("in_toxic"), in_clean.alias("in_clean"), (F.col("toxic") * F.log(in_toxic / in_clean)).alias("evidence"))
    voters = rated.where((F.col("evidence") >= EVIDENCE) & (F.col("in_toxic") >= LIFT * F.col("in_clean"))).orderBy(F.desc("evidence"), "term").limit(VOTERS).toPandas()
    if not len(voters):
        return None
    place = np.full(BUCKETS, -1)
    place[voters["term"]] = np.arange(len(voters))

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                text, term = held(block, place)
                votes = np.zeros((len(block), len(voters)), np.uint8)
                votes[text, term] = 1
                yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in np.packbits(votes, axis=1)], pa.binary())], ["votes"])

    packed = sorted(bytes(row["votes"]) for row in rows.mapInArrow(vote, "votes binary").collect())  # tasks end in any order
    votes = np.unpackbits(np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1), axis=1, count=len(voters))
    likely = label_model(votes, voters["in_toxic"].to_numpy(), voters["in_clean"].to_numpy(), sizes["toxic"] / (sizes["toxic"] + sizes["clean"]))
    return ToxicityModel(place, *fit_linear(votes, likely))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, predicted) for each row of docs, without a shuffle; predicted is 1 from a score of 0.5.

    NULL counts as an empty text, which has no toxic term. Without a model every text scores 0.
    Ids pass through; other columns are neither read nor returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            done = 0
            for block in blocks(batch.column(1)):
                score = model.score(block) if model else np.zeros(len(block))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(block)), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], [id_col, "score", "predicted"])
                done += len(block)

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, score double, predicted int")
