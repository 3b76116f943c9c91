"""BagMinHash signatures: equal places of two signatures estimate the weighted Jaccard similarity.

A text is a bag of word shingles, and a shingle's count is its weight. Every shingle owns random
points on the half-plane of time and weight, the same ones in every text, and each point belongs
to one place of the signature. A place keeps the time of its earliest point below the shingle's
weight. The weight axis is halved hierarchically: [0, 1), [1, 2), [2, 4), [4, 8) and so on each
have a Poisson process of their own, of which a text opens only those that its weights reach.
Points come in order of time, so a process ends as soon as it is later than every place.
"""

from __future__ import annotations

import numpy as np

from cuadra.llm.spans import Block, mix, range_hash

#: Words in a shingle; a shorter text is one shingle.
SHINGLE = 5
#: A signature has BANDS groups of ROWS places. Two texts are candidates if one group is equal,
#: which happens to all but one in 20,000 pairs that are 0.8 alike.
BANDS, ROWS = 25, 5
PLACES = BANDS * ROWS

STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text as (text, hash, count); a text without words has none."""
    first, hashed = block.windows(SHINGLE)
    text = block.word_text[first]
    short = np.flatnonzero((np.diff(block.word_offsets) > 0) & (np.diff(block.word_offsets) < SHINGLE))
    if len(short):
        text = np.concatenate([text, short])
        hashed = np.concatenate([hashed, range_hash(block.word_prefix, block.word_offsets[short], block.word_offsets[short + 1])])
    keys = mix(hashed ^ mix(text.astype(np.uint64)))
    order = np.argsort(keys)
    ordered = keys[order]
    begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])
    counts = np.diff(np.append(begins, len(ordered)))
    return text[order[begins]], hashed[order[begins]], counts


def signatures(n_texts: int, text: np.ndarray, hashed: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row of PLACES times for each text; those of a text without shingles are infinite."""
    best = np.full(n_texts * PLACES, np.inf)
    low, width = np.zeros(len(text)), np.ones(len(text))
    opened, level = [(text, mix(hashed), low, width, counts)], 1
    more = np.flatnonzero(counts > 1)
    while len(more):
        edge = 2.0 ** (level - 1)
        opened.append((text[more], mix(hashed[more] + np.uint64(level)), np.full(len(more), edge), np.full(len(more), edge), counts[more]))
        more = more[counts[more] > 2 * edge]
        level += 1
    text, seed, low, width, counts = (np.concatenate(parts) for parts in zip(*opened, strict=True))
    time, first, size = np.zeros(len(text)), 0, 1
    while len(text):
        number = np.arange(first + 1, first + size + 1, dtype=np.uint64)
        drawn = mix(seed[:, None] + number * STEP)
        place = mix(drawn)
        gaps = -np.log1p(-((drawn >> np.uint64(11)) * 2.0**-53)) / (PLACES * width[:, None])
        times = time[:, None] + np.cumsum(gaps, axis=1)
        below = low[:, None] + width[:, None] * ((place & np.uint64(0xFFFFFFFF)) * 2.0**-32) < counts[:, None]
        where = text[:, None] * PLACES + ((place >> np.uint64(32)) % np.uint64(PLACES)).astype(np.int64)
        np.minimum.at(best, where[below], times[below])
        latest = best.reshape(n_texts, PLACES).max(1)
        open_still = times[:, -1] < latest[text]
        text, seed, low, width, counts, time = (x[open_still] for x in (text, seed, low, width, counts, times[:, -1]))
        first, size = first + size, min(2 * size, 64)
    return best.reshape(n_texts, PLACES).astype(np.float32)


def band_keys(found: np.ndarray) -> np.ndarray:
    """For each text and band, one number that is equal where all places of the band are."""
    bits = np.ascontiguousarray(found).view(np.uint32).astype(np.uint64).reshape(len(found), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(found), BANDS))
    for row in range(ROWS):
        keys = mix(keys * STEP + bits[:, :, row])
    return keys
