"""Removal of long byte strings that occur more than once in a corpus.

A byte goes if any string of ``min_bytes`` bytes that covers it also starts
elsewhere, in the same document or another one.

Comparing every suffix of a corpus would mean moving each text once per byte, so
the work is cut down first without losing a match:

1. In each window of ``min_bytes`` bytes the short string with the smallest hash
   is the window's anchor.  Equal windows have equal anchors at equal places, so
   only windows whose anchor occurs twice can repeat.  Neighbouring windows
   mostly share an anchor; together they form a span, one row of a table.
2. Spans that are equal as a whole need no further comparison; those of one text are
   settled before any row leaves it.  They are known by a 128-bit BLAKE2 digest of
   their bytes, as in content-addressed storage, so no copy of a text has to travel
   to another one to be compared with it.
3. One copy of each remaining span is sent to the task of its anchor, which sorts
   the suffixes that start in the span's windows.  Prefix polynomial hashes and a
   binary search give the common extension of two suffixes, so a comparison takes
   a logarithmic number of steps, inside a merge sort.  Neighbours in sorted order
   that agree in ``min_bytes`` bytes are compared byte by byte before they count.
4. An anchor with very many different spans isn't sorted in one task: its windows
   are counted by the digests of their bytes instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.shared import MASK64, groups_of, map_batches, mix, row_key, type_of, utf8, written

BASE = 0x9E3779B97F4A7C15
PIECE = 1 << 18
"""Window starts handled at once, so that memory doesn't follow the length of a text."""
SORT_BYTES = 3 << 17
SORTED_SPANS = 3_000
"""Different spans of one anchor that a single task sorts; beyond it windows are counted."""


VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
"""A random number for each byte."""


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse."""
    steps = np.full((2, size), [[BASE], [pow(BASE, -1, 2**64)]], np.uint64)
    steps[:, 0] = 1
    powers, inverse = np.cumprod(steps, axis=1, dtype=np.uint64, out=steps)
    return powers, inverse


class PrefixHashes:
    """Hash of any stretch of a text in constant time."""

    def __init__(self, text: np.ndarray):
        powers, self.inverse = _powers(2 * PIECE if len(text) < 2 * PIECE else 1 << len(text).bit_length())
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(VALUES[text] * powers[: len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.inverse[start]


def digests(pieces: Iterable[bytes]) -> np.ndarray:
    """The 128-bit digest of each piece as two numbers."""
    return np.frombuffer(b"".join([blake2b(piece, digest_size=16).digest() for piece in pieces]), np.int64).reshape(-1, 2)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    n = len(x)
    blocks = np.concatenate([x, np.full(-n % width, MASK64, np.uint64)]).reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[: n - width + 1], before[width - 1 : n])


def find_spans(text: bytes, min_bytes: int, anchor_bytes: int) -> tuple[np.ndarray, ...]:
    """The spans of a text: anchor hash, first window start, windows, anchor position."""
    found = []
    data = np.frombuffer(text, np.uint8)
    width = min_bytes - anchor_bytes + 1
    low_bits = np.uint64(2 * PIECE - 1)
    for at in range(0, len(data) - min_bytes + 1, PIECE):
        piece = data[at : at + PIECE + min_bytes - 1]
        hashes = PrefixHashes(piece)
        short = mix(hashes.of(np.arange(len(piece) - anchor_bytes + 1), anchor_bytes))
        # The low bits hold the place, so that the leftmost of equal hashes wins.
        least = _sliding_min((short | low_bits) ^ low_bits | np.arange(len(short), dtype=np.uint64), width)
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        windows = np.diff(np.append(first, len(least)))
        place = (least[first] & low_bits).astype(np.int64)
        found.append((short[place].view(np.int64), first + at, windows, place + at))
    if not found:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.concatenate(x) for x in zip(*found))


def settle(text: bytes, spans: tuple[np.ndarray, ...], min_bytes: int) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, np.ndarray]]:
    """Settle what repeats inside one text, so that a phrase said a thousand times leaves as one row.

    Returns each different span once, with the two halves of its digest and the number
    of its occurrences, and the window starts of those that occur again, as runs
    (first, windows).
    """
    anchor, start, windows, place = spans
    digest = digests(text[a:b] for a, b in zip(start.tolist(), (start + windows - 1 + min_bytes).tolist()))
    number: dict[tuple[int, int], int] = {}
    which = np.array([number.setdefault(pair, len(number)) for pair in zip(*digest.T.tolist())], np.int64)
    _, first, count = np.unique(which, return_index=True, return_counts=True)
    again = np.flatnonzero(count[which] > 1)
    begin, end = start[again], start[again] + windows[again]
    new = np.concatenate([[True], begin[1:] != end[:-1]]) if len(again) else again.astype(bool)
    runs = begin[new], end[np.append(np.flatnonzero(new)[1:], len(again)) - 1] - begin[new] if len(again) else begin
    return (anchor[first], digest[first, 0], digest[first, 1], start[first], windows[first], place[first], count), runs


def _common(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share, up to ``limit``: a binary search over hashes."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), limit, np.int64)
    for _ in range(int(limit).bit_length()):
        middle = (low + high + 1) >> 1
        same = hashes.of(a, middle) == hashes.of(b, middle)
        low, high = np.where(same, middle, low), np.where(same, high, np.maximum(middle - 1, low))
    return low


def _less(text: np.ndarray, hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    shared = _common(hashes, a, b, limit)
    end = np.minimum(shared, limit - 1)
    return (shared < limit) & (text[a + end] < text[b + end])


def suffix_sort(text: np.ndarray, hashes: PrefixHashes, starts: np.ndarray, first: np.ndarray, size: np.ndarray, limit: int) -> np.ndarray:
    """Merge-sort the suffixes of each bucket by their first ``limit`` bytes, all buckets at once.

    ``first`` and ``size`` give, per suffix, where its bucket begins and how many it holds.
    """
    starts = starts.copy()
    run = 1
    while len(size) and run < size.max():
        i = np.flatnonzero(size > run)
        local = i - first[i]
        pair = local // (2 * run) * (2 * run)
        left = local - pair < run
        other = np.where(left, pair + run, pair)
        low = np.minimum(other, size[i])
        high = np.minimum(other + run, size[i])
        begin = low.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) >> 1
            mine, theirs = starts[i[open_]], starts[first[i[open_]] + middle]
            from_left = left[open_]
            # Equal suffixes keep their order: one of the left run goes before its equals.
            less = _less(text, hashes, np.where(from_left, theirs, mine), np.where(from_left, mine, theirs), limit)
            ahead = np.where(from_left, less, ~less)
            low[open_] = np.where(ahead, middle + 1, low[open_])
            high[open_] = np.where(ahead, high[open_], middle)
        own = np.where(left, local - pair, local - pair - run)
        moved = starts[i]
        starts[first[i] + pair + own + low - begin] = moved
        run *= 2
    return starts


def repeated_starts(text: np.ndarray, starts: np.ndarray, bucket: np.ndarray, length: int) -> np.ndarray:
    """The starts whose next ``length`` bytes also follow another start of the same bucket."""
    order = np.argsort(bucket, kind="stable")
    starts, bucket = starts[order], bucket[order]
    _, first, inverse, count = np.unique(bucket, return_index=True, return_inverse=True, return_counts=True)
    first, size = first[inverse], count[inverse]
    more = size > 1
    starts, size, first = starts[more], size[more], (np.cumsum(more) - 1)[first[more]]
    if not len(starts):
        return starts
    hashes = PrefixHashes(text)
    ordered = suffix_sort(text, hashes, starts, first, size, length)
    a, b = ordered[:-1], ordered[1:]
    near = np.flatnonzero((first[:-1] == first[1:]) & (hashes.of(a, length) == hashes.of(b, length)))
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    same = [near[k : k + 4096][(windows[a[near[k : k + 4096]]] == windows[b[near[k : k + 4096]]]).all(axis=1)] for k in range(0, len(near), 4096)]
    same = np.concatenate(same) if same else near
    return np.unique(np.concatenate([a[same], b[same]]))


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and length of each run of consecutive numbers."""
    first = np.flatnonzero(np.concatenate([[True], np.diff(starts) != 1])) if len(starts) else starts
    return starts[first], np.diff(np.append(first, len(starts)))


def _sort_spans(min_bytes: int):
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut batches down to what is sorted at once; every byte of it takes a hundred while it is sorted."""
        for batch in batches:
            rows = max(1, batch.num_rows * SORT_BYTES // max(1, batch.nbytes))
            yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups_of(parts(batches), "anchor", SORT_BYTES):
            pieces = table["bytes"].to_pylist()
            text = np.frombuffer(b"".join(pieces), np.uint8)
            lengths = np.array([len(p) for p in pieces])
            base = np.cumsum(lengths) - lengths
            windows = lengths - min_bytes + 1
            row = np.repeat(np.arange(len(pieces)), windows)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            # Equal windows stand at equal distances from their anchor.
            anchor = np.unique(table["anchor"].to_numpy(), return_inverse=True)[1]
            ahead = table["place"].to_numpy()[row] - table["start"].to_numpy()[row] - offset
            starts = repeated_starts(text, base[row] + offset, anchor[row] * (min_bytes + 1) + ahead, min_bytes)
            first, count = _runs(starts)  # never over two spans: a span has more bytes than windows
            row = np.searchsorted(base, first, side="right") - 1
            begin = table["start"].to_numpy()[row] + first - base[row]
            yield pa.RecordBatch.from_pydict({"doc": table["doc"].combine_chunks().take(pa.array(row)), "begin": begin, "end": begin + count - 1 + min_bytes})

    return run


def _count_windows(spans: DataFrame, doc: str, min_bytes: int) -> DataFrame:
    """The repeated windows of anchors with too many spans to sort, by counting digests of their bytes."""

    def digests_of(batch: pa.RecordBatch) -> dict:
        rows, out = [], []
        for i, (piece, start) in enumerate(zip(batch["bytes"].to_pylist(), batch["start"].to_pylist())):
            at = np.arange(len(piece) - min_bytes + 1)
            out.append((*digests(piece[k : k + min_bytes] for k in at).T, at + start))
            rows.append(np.full(len(at), i))
        one, two, begin = (np.concatenate(x) for x in zip(*out))
        return {"doc": batch["doc"].take(pa.array(np.concatenate(rows))), "one": one, "two": two, "begin": begin}

    windows = map_batches(spans, digests_of, f"doc {doc}, one bigint, two bigint, begin bigint")
    often = windows.groupBy("one", "two").count().where("count > 1").drop("count")
    return windows.join(often, ["one", "two"]).select("doc", "begin", (F.col("begin") + min_bytes).alias("end"))


def repeated_ranges(docs: DataFrame, min_bytes: int = 400, sorted_spans: int = SORTED_SPANS) -> DataFrame:
    """Byte ranges (doc, begin, end) covered by strings that occur twice; ranges may overlap.

    ``docs`` has a struct column ``doc`` that tells rows apart and a string column ``text``.
    """
    doc = type_of(docs, "doc")
    anchor_bytes = max(1, min_bytes // 3)

    def spans_of(batch: pa.RecordBatch) -> dict:
        found, runs = zip(*(settle(text, find_spans(text, min_bytes, anchor_bytes), min_bytes) for text in utf8(batch["text"])))
        row = np.concatenate([np.repeat(np.arange(len(x)), [len(f[0]) for f in x]) for x in (found, runs)])
        anchor, whole, more, start, windows, place, copies = (np.concatenate(x) for x in zip(*found))
        first, length = (np.concatenate(x) for x in zip(*runs))
        known, blank = np.arange(len(row)) >= len(anchor), np.zeros(len(first), np.int64)
        out = {k: np.concatenate([v, blank]) for k, v in (("anchor", anchor), ("whole", whole), ("more", more), ("place", place), ("copies", copies))}
        return {"doc": batch["doc"].take(pa.array(row)), "settled": known, "start": np.concatenate([start, first]), "windows": np.concatenate([windows, length])} | out

    columns = f"doc {doc}, settled boolean, start bigint, windows bigint, anchor bigint, whole bigint, more bigint, place bigint, copies bigint"
    found = written(map_batches(docs, spans_of, columns), "spans")
    spans, settled = found.where("not settled").drop("settled"), found.where("settled")
    differ = (F.min("whole") != F.max("whole")) | (F.min("more") != F.max("more"))
    repeated = spans.groupBy("anchor").agg(F.sum("copies").alias("n"), differ.alias("differ"))
    shared = written(spans.join(repeated.where("n > 1").select("anchor", "differ"), "anchor"), "shared-spans")
    copies = shared.groupBy("anchor", "whole", "more").agg(F.sum("copies").alias("copies"), F.max("differ").alias("differ"), F.min(F.struct("doc", "start", "windows", "place")).alias("one"))
    whole = shared.join(copies.where("copies > 1").select("anchor", "whole", "more"), ["anchor", "whole", "more"])
    whole = whole.select("doc", "start", "windows").unionByName(settled.select("doc", "start", "windows"))
    whole = whole.select("doc", F.col("start").alias("begin"), (F.col("start") + F.col("windows") - 1 + min_bytes).alias("end"))

    apart = copies.where("differ").select("anchor", "one.*")
    many = apart.groupBy("anchor").count().where(F.col("count") > sorted_spans).select("anchor", F.lit(True).alias("many"))
    wanted = apart.join(many, "anchor", "left").groupBy("doc").agg(F.collect_list(F.struct("anchor", "start", "windows", "place", "many")).alias("spans"))

    def cut(batch: pa.RecordBatch) -> dict:
        out = [(i, s, text[s["start"] : s["start"] + s["windows"] - 1 + min_bytes]) for i, (text, spans) in enumerate(zip(utf8(batch["text"]), batch["spans"].to_pylist())) for s in spans]
        return {"doc": batch["doc"].take(pa.array([x[0] for x in out], pa.int64()))} | {k: pa.array([x[1][k] for x in out], kind) for k, kind in (("anchor", pa.int64()), ("start", pa.int64()), ("place", pa.int64()), ("many", pa.bool_()))} | {"bytes": pa.array([x[2] for x in out], pa.binary())}

    pieces = written(map_batches(docs.join(wanted, "doc"), cut, f"doc {doc}, anchor bigint, start bigint, place bigint, many boolean, bytes binary"), "span-texts")
    ranges = f"doc {doc}, begin bigint, end bigint"
    ordered = pieces.where("many is null").repartition("anchor").sortWithinPartitions("anchor")
    return whole.unionByName(ordered.mapInArrow(_sort_spans(min_bytes), ranges)).unionByName(_count_windows(pieces.where("many"), doc, min_bytes))


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 400, keep: Sequence[str] = (), sorted_spans: int = SORTED_SPANS) -> DataFrame:
    """Cut every byte that a string of ``min_bytes`` bytes occurring twice covers, and return what is left.

    One row per row of ``docs``: the id, the columns ``keep``, ``kept`` (the remaining bytes, which may
    begin or end inside a character), ``kept_text`` (the same without such broken
    characters), ``n_bytes``, ``n_removed`` and ``n_spans``, the number of separate
    cuts.  Strings are judged on the input, so all copies go.  A null text is an
    empty one; rows that are equal count as copies of each other; other columns
    are ignored; an empty table gives an empty result.
    """
    others = [c for c in keep if c != id_col]
    carried = docs.select(row_key(id_col, text_col).alias("doc"), F.col(text_col).cast("string").alias("text"), F.struct(F.lit(0).alias("_"), *others).alias("others"))
    ranges = repeated_ranges(carried.select("doc", "text"), min_bytes, sorted_spans=sorted_spans).groupBy("doc").agg(F.collect_list(F.struct("begin", "end")).alias("cuts"))

    def cut(batch: pa.RecordBatch) -> dict:
        out = []
        for text, cuts in zip(utf8(batch["text"]), batch["cuts"]):
            if not cuts.is_valid:
                out.append((text, text.decode(), len(text), 0, 0))
                continue
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, cuts.values.field("begin").to_numpy(), 1)
            np.add.at(edges, cuts.values.field("end").to_numpy(), -1)
            gone = np.cumsum(edges) > 0
            kept = np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes()
            out.append((kept, kept.decode(errors="ignore"), len(text), len(text) - len(kept), int((gone[1:] > gone[:-1]).sum() + gone[0])))
        kept, kept_text, *counts = zip(*out)
        ids = batch["doc"].field("id")
        return {id_col: ids} | {c: batch["others"].field(c) for c in others} | {"kept": pa.array(kept, pa.binary()), "kept_text": pa.array(kept_text, pa.string())} | dict(zip(("n_bytes", "n_removed", "n_spans"), map(pa.array, counts)))

    columns = ", ".join(f"`{c}` {type_of(docs, c)}" for c in [id_col, *others]) + ", kept binary, kept_text string, n_bytes bigint, n_removed bigint, n_spans bigint"
    return map_batches(carried.join(ranges, "doc", "left"), cut, columns)
