"""Document quality by Bradley-Terry ranking: scores learned from pairs of a better and a worse text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.repetition import measure
from cuadra.llm.scratch import stored
from cuadra.llm.spans import Block, blocks, repeated

#: Kinds of bytes whose share of a text is a feature.
KINDS = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "stops": b".,;:", "cries": b"!?", "bars": b"|", "signs": b"#*$%&<>@=+~^_{}[]\\/", "breaks": b"\n"}
#: The weight of the penalty on large weights.
PENALTY = 1e-3
#: Width and number of the cells of scores in which texts are counted to weigh all pairs, and of the finer ones that find the threshold.
WIDTH, CELLS = 1 / 16, 1024
FINE = 1 << 16


def features(block: Block) -> np.ndarray:
    """One row of measures for each text, all of them finite and of like size."""
    found = measure(block)
    words, chars = np.maximum(found["n_words"], 1), np.maximum(found["word_chars"], 1)
    size = np.maximum(np.diff(block.offsets), 1)
    columns = [np.log1p(found["n_words"]) / 5, found["word_chars"] / words / 10]
    for kind in KINDS.values():
        flags = np.zeros(256, bool)
        flags[list(kind)] = True
        columns.append(block.per_text(flags[block.data]) / size)
    again, _ = repeated(block.word_text, block.word_hashes)
    columns.append(np.bincount(block.word_text[again], minlength=len(block)) / words)
    columns += [found[c] / words for c in ("n_repeat_words", "n_dup_lines")]
    columns += [found[c] / chars for c in found if c.startswith("repeat_")]
    shares = np.stack(columns, 1)
    return np.hstack([shares, np.sqrt(shares), shares > 0.02])


@dataclass
class QualityModel:
    """A linear score; texts that score under the threshold are rejected."""

    weights: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    threshold: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1, with one half at the threshold."""
        raw = (rows - self.centre) / self.scale @ self.weights
        return 1 / (1 + np.exp(-np.clip(raw - self.threshold, -30, 30)))


def fit_pairs(rows: np.ndarray, good: np.ndarray) -> QualityModel:
    """Fit the score on texts that are at hand, by their features and whether each is a better one."""
    return fit_summed(lambda part: part(rows, good))


def fit_summed(total: Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray], steps: int = 25) -> QualityModel:
    """Fit the score on every pair of a better and a worse text, by logistic loss on their features' differences.

    `total` sums what a function returns for parts of the texts, so these may lie anywhere. Newton's
    method needs the loss of all pairs, which follows from the numbers of better and worse texts in
    narrow cells of scores. The threshold is the score below which the share of worse texts lies. If
    one of the two kinds is missing, every text scores above it or every text below.
    """
    found = total(lambda rows, good: np.stack([np.hstack([len(k), k.sum(0), (k**2).sum(0)]) for k in (rows[~good], rows[good])]))
    (n_worse, n_better), (sums, squares) = found[:, 0], np.split(found[:, 1:].sum(0), 2)
    mean, n_pairs = sums / (n_worse + n_better), n_worse * n_better
    spread = np.sqrt(np.maximum(squares / (n_worse + n_better) - mean**2, 0))
    # Rounding here and below makes the model independent of the order in which parts are summed.
    centre, scale, weights = mean.round(6), np.maximum(spread, 1e-3).round(6), np.zeros(len(mean))
    if not n_pairs:
        return QualityModel(weights, centre, scale, -1.0 if n_better else 1.0)

    def placed(rows: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scaled = (rows - centre) / scale
        return scaled, good * CELLS + np.clip(np.rint(scaled @ weights / WIDTH) + CELLS // 2, 0, CELLS - 1).astype(int)

    def in_cells(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
        scaled, cell = placed(rows, good)
        return np.stack([np.bincount(cell, column, 2 * CELLS) for column in (np.ones(len(rows)), *scaled.T)], 1)

    level = np.arange(CELLS) * WIDTH
    chance = 1 / (1 + np.exp(-np.clip(level[:, None] - level, -30, 30)))  # better texts by worse ones
    for _ in range(steps):
        worse, better = np.split(total(in_cells), 2)
        slope = ((1 - chance) @ worse[:, 0] @ better[:, 1:] - better[:, 0] @ (1 - chance) @ worse[:, 1:]) / n_pairs - PENALTY * weights
        bend = chance * (1 - chance) / n_pairs
        share = np.hstack([better[:, 0] @ bend, bend @ worse[:, 0]])

        def curved(rows: np.ndarray, good: np.ndarray, share: np.ndarray = share) -> np.ndarray:
            scaled, cell = placed(rows, good)
            return (scaled * share[cell][:, None]).T @ scaled

        across = better[:, 1:].T @ bend @ worse[:, 1:]
        step = np.linalg.solve(total(curved) - across - across.T + PENALTY * np.eye(len(weights)), slope)
        weights = (weights + step).round(6)
        if np.abs(step).max() < 1e-3:
            break

    low, width = -(2.0**20), 2.0**21 / FINE
    for _ in range(3):  # each time within the cell that holds the first text above the threshold
        def ranked(rows: np.ndarray, good: np.ndarray, low: float = low, width: float = width) -> np.ndarray:
            cell = np.clip(np.floor(((rows - centre) / scale @ weights - low) / width), -1, FINE).astype(int)
            return np.bincount(cell + 1, minlength=FINE + 2)

        cell = int(np.searchsorted(np.cumsum(total(ranked)), n_worse, side="right")) - 1
        low, width = low + cell * width, width / FINE
    return QualityModel(weights, centre, scale, low)


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel | None:
    """Fit on all labelled documents; of repeated labels the largest counts.

    Features are stored once, and the driver gets sums over them only. Returns None where no document is labelled.
    """

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in blocks(batch.column(1)):
                rows = pa.array(list(features(block).astype(np.float32)), pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(block)), rows], [id_col, "features"])
                done += len(block)

    id_type = docs.schema[id_col].dataType.simpleString()
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(id_col).agg((F.max(label_col) > 0).alias("good"))
    # Features, not texts, meet the labels, so that a shuffle for many labels stays small.
    rows = docs.select(id_col, text_col).mapInArrow(measured, f"`{id_col}` {id_type}, features array<float>").join(known, id_col)
    rows = stored(rows.select("features", "good"), "quality-features")
    if rows.isEmpty():
        return None

    def total(part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = None
            for batch in batches:
                if len(batch):
                    table = batch.column(0).flatten().to_numpy().reshape(len(batch), -1).astype(float)
                    more = part(table, batch.column(1).to_numpy(zero_copy_only=False))
                    found = more if found is None else found + more
            if found is not None:
                yield pa.RecordBatch.from_arrays([pa.array([found.astype(float).tobytes()], pa.binary()), pa.array([list(found.shape)], pa.list_(pa.int64()))], ["part", "shape"])

        return sum(np.frombuffer(bytes(r["part"])).reshape(r["shape"]) for r in rows.mapInArrow(run, "part binary, shape array<long>").collect())

    return fit_summed(total)


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, predicted) for each row of docs, without a shuffle; predicted is 1 from a score of 0.5.

    NULL counts as an empty text, which is scored like any other. Without a model every text
    scores 0.5. Ids pass through; other columns are neither read nor returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            done = 0
            for block in blocks(batch.column(1)):
                score = model.score(features(block)) if model else np.full(len(block), 0.5)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(block)), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], [id_col, "score", "predicted"])
                done += len(block)

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, score double, predicted int")
