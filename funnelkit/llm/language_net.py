"""Language of texts by a small convolutional network over their bytes.

Filters of several widths slide over the bytes of a text; of each window of fixed
length only the strongest response of every filter counts, and a softmax layer turns
these into the chances of the languages.  A text's chances are the mean over all of
its windows.  The network is trained in numpy on a sample of windows that holds each
language about equally often.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.shared import map_batches, mix, type_of

WINDOW = 256
"""Bytes of a window; the last one of a text is filled up with zeros."""
WIDTHS = (2, 3, 4)
FILTERS = 16
"""Filters of each width."""
UNKNOWN = "und"
"""What texts without a letter get."""
TOGETHER = 256
"""Windows that go through the filters at once."""
LETTER = regex.compile(r"\p{L}")


def windows_of(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of lower-cased texts as rows of ``WINDOW`` bytes, and the number of rows of each text."""
    data = [t.lower().encode() for t in texts]
    rows = np.array([len(d) // WINDOW + 1 for d in data], np.int64)  # so zeros follow each text
    return np.frombuffer(b"".join(d.ljust(n * WINDOW, b"\0") for d, n in zip(data, rows.tolist())), np.uint8).reshape(-1, WINDOW), rows


@dataclass
class Network:
    """For each place in a filter the weight of each byte, by filter; then the layer that weighs the filters."""

    languages: list[str]
    taps: list[np.ndarray]
    """One array (byte, filter) for each place; the narrower filters come first and lack the later places."""
    dense: np.ndarray
    bias: np.ndarray

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """The response of every filter at every place of the windows: (window, place, filter)."""
        flat = np.append(rows.ravel(), np.zeros(len(self.taps), np.uint8))
        out = self.taps[0][flat[: rows.size]]
        for at, tap in enumerate(self.taps[1:], 1):
            out[:, -tap.shape[1] :] += tap[flat[at : at + rows.size]]
        return out.reshape(*rows.shape, -1)

    def chances(self, strongest: np.ndarray) -> np.ndarray:
        score = np.maximum(strongest, 0) @ self.dense + self.bias
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)

    def of_windows(self, rows: np.ndarray) -> np.ndarray:
        return self.chances(np.concatenate([self.responses(rows[at : at + TOGETHER]).max(axis=1) for at in range(0, len(rows), TOGETHER)]))


def train(rows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 6, rate: float = 0.01, seed: int = 7) -> Network:
    """Train on labelled windows (``labels`` are places in ``languages``) by gradient steps of adaptive size."""
    r, filters = np.random.default_rng(seed), FILTERS * len(WIDTHS)
    widths = [filters - FILTERS * sum(w <= at for w in WIDTHS) for at in range(max(WIDTHS))]
    draw = lambda *shape: (0.1 * r.standard_normal(shape)).astype(np.float32)
    net = Network(languages, [draw(256, n) for n in widths], draw(filters, len(languages)), np.zeros(len(languages), np.float32))
    weights = [*net.taps, net.dense, net.bias]
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    step = 0
    for _ in range(epochs if len(languages) > 1 else 0):
        order = r.permutation(len(rows))
        for at in range(0, len(order), 128):
            own = order[at : at + 128]
            found = net.responses(rows[own])
            place = found.argmax(axis=1)
            strongest = np.take_along_axis(found, place[:, None], axis=1)[:, 0]
            slope = net.chances(strongest)
            slope[np.arange(len(own)), labels[own]] -= 1
            slope /= len(own)
            back = slope @ net.dense.T * (strongest > 0)
            # Only the strongest place of a window has taken part, so only its bytes learn.
            slopes, flat = [], np.append(rows[own].ravel(), np.zeros(len(net.taps), np.uint8))
            for tap, w in enumerate(net.taps):
                n = w.shape[1]
                byte = flat[(np.arange(len(own))[:, None] * WINDOW + place + tap)[:, -n:]].astype(np.int64)
                slopes.append(np.bincount((byte * n + np.arange(n)).ravel(), back[:, -n:].ravel(), w.size).reshape(w.shape))
            slopes += [np.maximum(strongest, 0).T @ slope, slope.sum(axis=0)]
            step += 1
            for w, g, mean, square in zip(weights, slopes, means, squares):
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return net


def fit_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", training: Column | None = None, windows: int = 12_000) -> Network:
    """Train on a sample of about ``windows`` windows of 256 bytes, chosen by a hash, the same number for each language if it has as many.

    Rows without a language or text, and those that don't meet ``training``, take no part.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    known = (known.where(training) if training is not None else known).select(F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    sizes = known.groupBy("lang").agg(F.sum(F.floor(F.octet_length("text") / WINDOW) + 1).alias("n")).collect()
    share = {x.lang: windows / len(sizes) / x.n for x in sizes}

    def some(batch: pa.RecordBatch) -> dict:
        rows, count = windows_of(batch["text"].to_pylist())
        text = np.repeat(np.arange(len(count)), count)
        key = mix(batch["key"].to_numpy().view(np.uint64)[text] + np.arange(len(text), dtype=np.uint64) - np.repeat(np.cumsum(count) - count, count).astype(np.uint64))
        chosen = np.flatnonzero(key / 2**64 < np.array([share[x] for x in batch["lang"].to_pylist()])[text])
        return {"key": key[chosen].view(np.int64), "lang": batch["lang"].take(pa.array(text[chosen])), "bytes": pa.array([rows[i].tobytes() for i in chosen], pa.binary())}

    sample = map_batches(known, some, "key long, lang string, bytes binary").toPandas().sort_values(["key", "lang"])
    languages = sorted(sample["lang"].unique())
    return train(np.frombuffer(b"".join(sample["bytes"]), np.uint8).reshape(-1, WINDOW), np.searchsorted(languages, sample["lang"]), languages)


def find_language(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """The language of every whole text: the id, the columns ``keep``, ``lang_pred`` and ``score``, its chance from 0 to 1.

    Texts that are null or have no letter get ``und`` and the score 0, and so do all if
    the network has seen no language.  Equal texts get equal results; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(network)
    names = [id_col, *(c for c in keep if c != id_col)]

    def judge(batch: pa.RecordBatch) -> dict:
        net, texts = model.value, batch["__text"].to_pylist()
        own = [i for i, t in enumerate(texts) if t and net.languages and LETTER.search(t)]
        found, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if own:
            rows, count = windows_of([texts[i] for i in own])
            first = np.cumsum(count) - count
            size = (rows != 0).sum(axis=1)
            mean = np.add.reduceat(net.of_windows(rows) * size[:, None], first) / np.add.reduceat(size, first)[:, None]
            found[own], score[own] = np.array(net.languages, object)[mean.argmax(axis=1)], np.minimum(mean.max(axis=1), 1)
        return {c: batch[c] for c in names} | {"lang_pred": pa.array(found, pa.string()), "score": score}

    columns = ", ".join(f"`{c}` {type_of(docs, c)}" for c in names)
    return map_batches(docs.select(*names, F.col(text_col).cast("string").alias("__text")), judge, f"{columns}, lang_pred string, score double")
