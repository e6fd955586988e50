"""Text quality scores from gradient-boosted trees over document statistics.

Statistics of whole texts go into histogram bins; each tree splits the bins where
the loss falls most.  A trained forest is a set of flat arrays, which numpy walks
for many texts at once, one level at a time.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.shared import map_batches, type_of, utf8

STATISTICS = (
    "log_bytes", "log_words", "mean_word", "long_words", "short_words", "distinct_words", "commonest_word",
    "distinct_lines", "words_a_line", "letters", "beyond_ascii", "upper", "digits", "blank", "full_stops", "commas",
    "other_marks", "commonest_mark", "mark_ends", "lone_marks", "byte_entropy", "compressed", "repeated_pairs", "capital_words",
)
"""What the trees see of a text, in order; none of it names its id, language, source or labels."""
BINS = 64
_UPPER, _LOWER, _DIGIT = np.zeros((3, 256), bool)
_UPPER[65:91], _LOWER[97:123], _DIGIT[48:58] = True, True, True
_MARKS = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
_ENDS = re.compile(rb"[^\s\w\x80-\xff](?=\s|$)")
SLICE = 1 << 15


def statistics_of(text: bytes) -> list[float]:
    """The statistics of one text; all are finite, also for an empty one."""
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    size, count = max(1, len(text)), max(1, len(words))
    bytes_ = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    share = bytes_[bytes_ > 0] / size
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    distinct: dict[bytes, int] = {}
    for w in words:
        distinct[w] = distinct.get(w, 0) + 1
    marks = bytes_ * _MARKS
    return [
        np.log1p(len(text)), np.log1p(len(words)), lengths.mean() if words else 0.0, (lengths > 12).sum() / count, (lengths < 3).sum() / count,
        len(distinct) / count, max(distinct.values(), default=0) / count, len(set(lines)) / max(1, len(lines)), len(words) / max(1, len(lines)),
        bytes_[_UPPER | _LOWER].sum() / size, bytes_[128:].sum() / size, bytes_[_UPPER].sum() / size, bytes_[_DIGIT].sum() / size, bytes_[[32, 9, 10, 13]].sum() / size,
        bytes_[46] / count, bytes_[44] / count, (marks.sum() - bytes_[46] - bytes_[44]) / size, marks.max() / count, len(_ENDS.findall(text)) / count,
        (lengths == 1).sum() / count, float(-(share * np.log2(share)).sum()) if text else 0.0,
        # Whole texts, compressed in slices: what repeats nearby.
        sum(len(zlib.compress(text[at : at + SLICE], 1)) for at in range(0, len(text), SLICE)) / size,
        1 - len(set(zip(words, words[1:]))) / max(1, len(words) - 1) if len(words) > 1 else 0.0, sum(map(bytes.istitle, words)) / count,
    ]


@dataclass
class Forest:
    """All trees as flat arrays: the split statistic (-1 for a leaf), its limit, the left child (the right one follows it) and the value."""

    split: np.ndarray
    limit: np.ndarray
    child: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    base: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of statistics."""
        at = np.tile(self.roots, (len(rows), 1))
        while (inner := self.split[at] >= 0).any():
            right = np.take_along_axis(rows, np.maximum(self.split[at], 0), axis=1) > self.limit[at]
            at = np.where(inner, self.child[at] + right, at)
        return 1 / (1 + np.exp(-self.base - self.value[at].sum(axis=1)))


def train(rows: np.ndarray, labels: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.15, least_weight: float = 2.0, penalty: float = 1.0) -> Forest:
    """Boost trees on the logistic loss; without two different labels the forest is a constant."""
    mean = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(mean / (1 - mean)))
    split, limit, child, value, roots = [], [], [], [], []
    score = np.full(len(labels), base)
    edges = [np.unique(np.quantile(column, np.arange(1, BINS) / BINS)) for column in rows.T] if len(rows) else []
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)], axis=1) if len(rows) else np.zeros((0, 0), int)
    for _ in range(trees if len(np.unique(labels)) > 1 else 0):
        chance = 1 / (1 + np.exp(-score))
        slope, weight = labels - chance, chance * (1 - chance)
        roots.append(len(split))
        split.append(-1), limit.append(0.0), child.append(0), value.append(0.0)
        level = [(roots[-1], np.arange(len(labels)))]
        for left_over in range(depth, -1, -1):
            below = []
            for node, own in level:
                g, h = slope[own].sum(), weight[own].sum()
                best = (1e-6, 0, 0)
                for k in range(rows.shape[1]) if left_over else ():
                    gl = np.cumsum(np.bincount(binned[own, k], slope[own], BINS))[:-1]
                    hl = np.cumsum(np.bincount(binned[own, k], weight[own], BINS))[:-1]
                    gain = gl**2 / (hl + penalty) + (g - gl) ** 2 / (h - hl + penalty) - g**2 / (h + penalty)
                    gain[(hl < least_weight) | (h - hl < least_weight)] = 0
                    at = int(gain.argmax())
                    if at < len(edges[k]):
                        best = max(best, (float(gain[at]), k, at))
                if best[0] <= 1e-6:
                    value[node] = rate * g / (h + penalty)
                    score[own] += value[node]
                    continue
                _, k, at = best
                split[node], limit[node], child[node] = k, float(edges[k][at]), len(split)
                left = binned[own, k] <= at
                for part in (own[left], own[~left]):
                    below.append((len(split), part))
                    split.append(-1), limit.append(0.0), child.append(0), value.append(0.0)
            level = below
    return Forest(*(np.array(x, kind) for x, kind in ((split, int), (limit, float), (child, int), (value, float), (roots, int))), base)


def text_statistics(docs: DataFrame, id_col: str, text_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """The statistics of every whole text, as one array."""
    names = [id_col, *(c for c in keep if c != id_col)]
    columns = ", ".join(f"`{c}` {type_of(docs, c)}" for c in names)
    rows = docs.select(*names, F.col(text_col).cast("string").alias("__text"))
    return map_batches(rows, lambda b: {c: b[c] for c in names} | {"statistics": pa.array([statistics_of(t) for t in utf8(b["__text"])], pa.list_(pa.float64()))}, f"{columns}, statistics array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", training: Column | None = None, rows: int = 12_000) -> Forest:
    """Train on a sample of about ``rows`` labelled texts, chosen by a hash of their id.

    Only rows that meet ``training`` take part; null or repeated ids and null labels don't.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("double").alias("__label")).dropDuplicates([id_col])
    known = known.where(training) if training is not None else known
    share = rows / max(rows, known.count())
    known = known.where(F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = docs.select(id_col, text_col).join(known, id_col)
    found = text_statistics(sample, id_col, text_col, ["__label"]).select(id_col, "statistics", "__label").toPandas().sort_values(id_col)
    return train(np.array(found["statistics"].tolist()).reshape(len(found), len(STATISTICS)), found["__label"].to_numpy(float))


def score_quality(docs: DataFrame, forest: Forest, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Score every text: the id, the columns ``keep`` and ``score`` from 0 to 1, higher for better texts.

    Null texts score as empty ones do; equal texts score equally.
    """
    model = docs.sparkSession.sparkContext.broadcast(forest)
    names = [id_col, *(c for c in keep if c != id_col)]
    columns = ", ".join(f"`{c}` {type_of(docs, c)}" for c in names)
    rows = docs.select(*names, F.col(text_col).cast("string").alias("__text"))
    return map_batches(rows, lambda b: {c: b[c] for c in names} | {"score": model.value.scores(np.array([statistics_of(t) for t in utf8(b["__text"])]))}, f"{columns}, score double")
