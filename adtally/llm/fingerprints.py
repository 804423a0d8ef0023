"""Document fingerprints by locally consistent parsing.

A text is cut into phrases of two to five symbols, each phrase gets a name, and the names are cut
again, level by level, until one name is left. Where a cut falls is decided by deterministic coin
tossing, which looks at a few neighbouring symbols only. A passage that two texts share is thus cut
the same way in both, wherever it stands, and all phrases inside it have the same names.

The fingerprint holds the last name, which stands for the whole text, and a sketch of all phrase names
from ``LEVEL`` upwards. The likeness of two fingerprints is the estimated share of phrases in common.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from adtally.llm.common import small_batches

# Phrases of this level are about 20 bytes long.
LEVEL = 3
# A sketch keeps the smallest name in each of so many equal parts of the hash space, as a tag from 1 to TAGS.
BINS, TAGS = 128, 255
# Texts are parsed together up to this many bytes; a longer one is parsed alone.
PARSED_BYTES = 1 << 20
NONE = np.uint64(2**64 - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _toss_table() -> np.ndarray:
    """New label for each pair (label, left label) below 128: place and value of the lowest bit that differs."""
    own, left = np.meshgrid(np.arange(128), np.arange(128), indexing="ij")
    place = np.bitwise_count((own ^ left) - 1 & ~(own ^ left)).astype(np.int64) % 8
    return (2 * place + (own >> place & 1)).astype(np.uint8).ravel()


def _free_table() -> np.ndarray:
    """The smallest of the labels 0, 1 and 2 that neither neighbour has, for each pair of labels below 8."""
    return np.array([min({0, 1, 2} - {a, b}) for a in range(8) for b in range(8)], np.uint8)


TOSS, FREE = _toss_table(), _free_table()


def _joined_runs(names: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeats of one symbol become one symbol, named for the symbol and how often it stands there."""
    new = np.concatenate([[True], names[1:] != names[:-1]])
    new[heads] = True
    at = np.flatnonzero(new)
    lengths = np.diff(at, append=len(names)).astype(np.uint64)
    out = names[at]
    again = lengths > 1
    out[again] = _mixed(out[again] + _mixed(lengths[again]))
    return out, np.searchsorted(at, heads)


def _phrase_starts(names: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Where phrases start: at each text's head and at local maxima of labels from 0 to 2."""
    left = np.concatenate([names[:1], names[:-1]])
    left[heads] = names[heads] ^ np.uint64(1)
    differ = names ^ left
    place = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)).astype(np.uint64) % np.uint64(64)
    labels = (2 * place + (names >> place & np.uint64(1))).astype(np.uint8)
    for _ in range(3):  # fewer than 128, 14, 8 and then 6 labels
        before = np.concatenate([labels[:1], labels[:-1]])
        before[heads] = labels[heads] ^ 1
        labels = TOSS[labels.astype(np.int64) << 7 | before]
    # 7 stands outside the texts: unlike any label, and never below a text's last symbol.
    padded = np.full(len(labels) + 1, 7, np.uint8)
    padded[:-1] = labels
    ends = np.append(heads[1:], len(labels)) - 1
    first, last = np.zeros(len(labels), bool), np.zeros(len(labels), bool)
    first[heads], last[ends] = True, True
    for label in (3, 4, 5):
        at = np.flatnonzero(padded[:-1] == label)
        before = np.where(first[at], 7, padded[at - 1]).astype(np.int64)
        after = np.where(last[at], 7, padded[at + 1])
        padded[at] = FREE[before << 3 | after]
    labels = padded[:-1]
    top = np.zeros(len(labels), bool)
    top[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    return np.flatnonzero((top & ~last) | first)


def _named(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A name for each phrase, made of its symbols in order; a single symbol keeps its name."""
    lengths = np.diff(starts, append=len(names))
    out = names[starts]
    for i in range(1, int(lengths.max())):
        longer = np.flatnonzero(lengths > i)
        out[longer] = _mixed(out[longer] * np.uint64(0x9E3779B97F4A7C15) + names[starts[longer] + i])
    return out


def _parsed(data: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Last name and sketch bins of texts that are not empty."""
    names = np.frombuffer(b"".join(data), np.uint8).astype(np.uint64)
    heads = np.cumsum([0, *map(len, data[:-1])])
    smallest = np.full(len(data) * BINS, NONE)
    level = 0
    while level < LEVEL or len(names) > len(heads):
        names, heads = _joined_runs(names, heads)
        starts = _phrase_starts(names, heads)
        names, heads = _named(names, starts), np.searchsorted(starts, heads)
        level += 1
        if level >= LEVEL:
            values = _mixed(names)
            text = np.repeat(np.arange(len(heads)), np.diff(heads, append=len(names)))
            np.minimum.at(smallest, text * BINS + (values >> np.uint64(57)).astype(np.int64), values)
    tags = np.where(smallest == NONE, 0, smallest % np.uint64(TAGS) + np.uint64(1)).astype(np.uint8)
    return names, tags.reshape(-1, BINS)


def fingerprints(texts: list[str]) -> list[str]:
    """A fingerprint of each text: 16 hexadecimal digits for the whole text, then its sketch in base 64."""
    data = [t.encode() for t in texts]
    names, tags = np.zeros(len(data), np.uint64), np.zeros((len(data), BINS), np.uint8)
    group, size = [], 0
    for i, text in enumerate([*data, None]):
        if group and (text is None or size + len(text) > PARSED_BYTES):
            names[group], tags[group] = _parsed([data[g] for g in group])
            group, size = [], 0
        if text:
            group.append(i)
            size += len(text)
    return [f"{name:016x}" + base64.b64encode(tag.tobytes()).decode() for name, tag in zip(names.tolist(), tags)]


def likeness(one: str, other: str) -> float:
    """Estimated share of phrases that two fingerprints have in common, from 0 to 1; 1 if they are equal."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(base64.b64decode(f[16:]), np.uint8) for f in (one, other))
    equal, both, any_ = (int(np.count_nonzero(x)) for x in ((a == b) & (a > 0), (a > 0) & (b > 0), a | b))
    # Of the different names in bins that both have, one in TAGS gets the same tag.
    same = max(0.0, (TAGS * equal - both) / (TAGS - 1))
    return 2 * same / (any_ + same)


def fingerprint_texts(rows: DataFrame, text: str = "text", others: Sequence[str] = ()) -> DataFrame:
    """``rows`` with the ``fingerprint`` of a text column instead of the text.

    Other text columns of the same row, such as a later version, are compared with it: for each of ``others`` the
    result has ``<name>_fingerprint`` and ``near_<name>``, the likeness of the two from 0 to 1. A null text
    counts as empty; an empty text is like an empty one (1) and unlike any other (0). Equal texts have equal
    fingerprints. All other columns stay; one that has the name of a new column is replaced.
    """
    new = ["fingerprint", *(f"{o}_fingerprint" for o in others), *(f"near_{o}" for o in others)]
    kept = [f for f in rows.schema.fields if f.name not in {text, *others, *new}]
    schema = StructType(kept + [StructField(n, DoubleType() if n.startswith("near_") else StringType()) for n in new])

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [[t or "" for t in batch.column(c).to_pylist()] for c in (text, *others)]
            different = list({t: None for column in texts for t in column})
            known = dict(zip(different, fingerprints(different)))
            marks = [[known[t] for t in column] for column in texts]
            near = [[likeness(a, b) for a, b in zip(marks[0], other)] for other in marks[1:]]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), *(pa.array(m, pa.string()) for m in marks),
                 *(pa.array(n, pa.float64()) for n in near)], names=[f.name for f in schema.fields])

    return rows.select(*[f.name for f in kept], text, *others).mapInArrow(marked, schema)
