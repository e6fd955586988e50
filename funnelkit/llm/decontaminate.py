"""Removal of benchmark passages from training texts.

A benchmark item is searched as its windows of ten words.  Each shard of the
training texts gets an FM-index; all windows are searched in it at once and their
places merge into spans.  An occurrence consists of benchmark words only, so the
index holds just the stretches of such words that are as long as a window.

The benchmark goes to the tasks in blocks of bounded size, with one pass over the
texts for each block; one block is the rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.fm_index import FMIndex
from funnelkit.llm.shared import map_batches, type_of, utf8

WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
"""A-Z become lower case; digits, letters and all beyond ASCII stay; the rest separates words."""
SHARD_WORDS = 1 << 20
BLOCK_CHARS = 8 << 20
"""Benchmark text searched in one pass; its windows take some 75 times as much memory where they are made."""


class Phrases:
    """The windows of some benchmark items, as word numbers; 0 is no word."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.words: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str | None]] = {}
        for item, text in items:
            ids = [self.words.setdefault(w, len(self.words) + 1) for w in text.encode().translate(WORD_BYTES).split()]
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                windows.setdefault(tuple(ids[at : at + window]), set()).add(item)
        self.items = list(windows.values())
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.table = np.zeros((len(windows), window), np.int64)
        for row, ids in zip(self.table, windows):
            row[: len(ids)] = ids

    def search(self, texts: list[np.ndarray]) -> list[tuple[int, int, int, set]]:
        """(text, first word, end, items) for each occurrence; texts are word numbers."""
        found: list[tuple[int, int, int, set]] = []
        if not self.items:
            return found
        shard, places, size = [], [], 0
        for row, ids in enumerate(texts):
            known = np.concatenate([[0], ids > 0, [0]]).astype(np.int8)
            edges = np.flatnonzero(np.diff(known)).reshape(-1, 2)
            for a, b in edges[edges[:, 1] - edges[:, 0] >= self.lengths.min()]:
                # A stretch longer than a shard goes on in the next one, with a window's overlap.
                for begin in range(a, b, SHARD_WORDS):
                    piece = ids[begin : min(b, begin + SHARD_WORDS + self.table.shape[1] - 1)]
                    shard += [piece, np.zeros(1, ids.dtype)]
                    places.append((size, row, begin))
                    size += len(piece) + 1
                    if size >= SHARD_WORDS:
                        found += self._in_shard(shard, places)
                        shard, places, size = [], [], 0
        return found + (self._in_shard(shard, places) if shard else [])

    def _in_shard(self, shard: list[np.ndarray], places: list[tuple[int, int, int]]) -> list[tuple[int, int, int, set]]:
        phrase, start = FMIndex(np.concatenate(shard).astype(np.int64), len(self.words) + 1).find(self.table, self.lengths)
        first, row, begin = np.array(places).T
        piece = np.searchsorted(first, start, side="right") - 1
        word = begin[piece] + start - first[piece]
        return [(r, w, w + n, self.items[p]) for r, w, n, p in zip(row[piece].tolist(), word.tolist(), self.lengths[phrase].tolist(), phrase.tolist())]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _without(text: bytes, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans and what stands between them."""
    letters = np.concatenate([[32], np.frombuffer(text.translate(WORD_BYTES), np.uint8), [32]]) != 32
    edges = np.flatnonzero(letters[1:] != letters[:-1]).reshape(-1, 2)
    at, kept = 0, []
    for a, b in spans:
        kept.append(text[at : edges[a, 0]])
        at = edges[b - 1, 1]
    return b"".join([*kept, text[at:]]).decode()


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = 10, with_text: bool = False, keep: Sequence[str] = (), block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Find the words of each text that repeat ``window`` or more words of a benchmark item.

    An item of fewer words counts as a whole; one without words never occurs.  One
    row per row of ``docs``: the id, the columns ``keep``, ``n_words``, ``n_hit``
    (words inside an occurrence), ``items`` (ids of the occurring items as strings,
    sorted; items without an id mark words but aren't named) and ``spans`` (first
    word and end of each run of such words); ``with_text`` adds ``clean_text``, the
    text without them.  Null texts have no words; rows that are equal each get the
    same result; an empty benchmark finds nothing.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text")).where("text is not null")
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars) or 1
    context = docs.sparkSession.sparkContext
    names = [id_col, *(c for c in keep if c != id_col)]
    columns = ", ".join(f"`{c}` {type_of(docs, c)}" for c in names)
    span = "array<struct<begin:bigint,end:bigint>>"
    found = docs.select(*names, F.col(text_col).cast("string").alias("__text"), F.array().cast("array<string>").alias("__items"), F.array().cast(span).alias("__spans"))

    def search(rows: DataFrame, block: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        phrases = context.broadcast(Phrases([tuple(r) for r in part.collect()], window))
        last = block == blocks - 1

        def mark(batch: pa.RecordBatch) -> dict:
            own, texts = phrases.value, utf8(batch["__text"])
            number = own.words.get
            ids = [np.array([number(w, 0) for w in text.translate(WORD_BYTES).split()], np.int32) for text in texts]
            named = [set(x) for x in batch["__items"].to_pylist()]
            spans = [[(s["begin"], s["end"]) for s in x] for x in batch["__spans"].to_pylist()]
            for row, begin, end, its in own.search(ids):
                spans[row].append((begin, end))
                named[row] |= its
            spans = [_merged(s) if s else s for s in spans]
            out = {c: batch[c] for c in names}
            as_spans = pa.array([[{"begin": a, "end": b} for a, b in s] for s in spans], pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))
            as_items = pa.array([sorted(x for x in n if x is not None) for n in named], pa.list_(pa.string()))
            if not last:
                return out | {"__text": batch["__text"], "__items": as_items, "__spans": as_spans}
            out |= {"n_words": pa.array(map(len, ids), pa.int64()), "n_hit": pa.array([sum(b - a for a, b in s) for s in spans], pa.int64()), "items": as_items, "spans": as_spans}
            return out | ({"clean_text": pa.array([_without(t, s) if s else t.decode() for t, s in zip(texts, spans)], pa.string())} if with_text else {})

        end = f"n_words bigint, n_hit bigint, items array<string>, spans {span}" + ", clean_text string" * with_text
        return map_batches(rows, mark, f"{columns}, {end if last else f'__text string, __items array<string>, __spans {span}'}")

    return reduce(search, range(blocks), found)
