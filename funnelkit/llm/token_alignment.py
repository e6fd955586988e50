"""Alignment of the tokens that two tokenizers cut the same text into.

Where tokens of both end at the same byte, the text falls into groups.  Every token points
to the token that overlaps it and reaches farthest to the right; following these
pointers, twice as far in every step, leads to the token that ends the group.

The ids of a group are linked, one of each tokenizer with one of the other.  How many
documents of a corpus hold a pair of ids linked is counted in blocks of documents: a
block names each of its pairs once and gets one answer for it, so what is shuffled are
the distinct pairs of the blocks, not the links of the texts.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.byte_bpe import byte_characters
from funnelkit.llm.shared import map_batches, type_of, written

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the byte-level tokenizer cuts text into words before merging."""


REMEMBERED = 1 << 21
"""Characters of words whose tokens a worker remembers before it starts anew."""
TOGETHER = 1 << 16
"""Tokens that are aligned at once, so that memory doesn't follow the length of a text."""


class Vocabulary:
    """The bytes of every token, to join and measure many tokens at once."""

    def __init__(self, tokens: Sequence[bytes]):
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.width = len(str(len(tokens)))
        self.digits = np.array([f"{i:>{self.width}}" for i in range(len(tokens))], f"S{self.width}").view(np.uint8).reshape(-1, self.width)
        self.kind = np.dtype("<u2" if len(tokens) <= 1 << 16 else "<u4")

    def join(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        return self.data[np.repeat(self.starts[ids] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())].tobytes()


class Words(dict):
    """The tokens of words that follow a space, as packed ids, for a sentencepiece model."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor, kind: np.dtype):
        self.model, self.kind, self.held = model, kind, 0
        # Where pieces have spaces at their beginning only, a word's pieces don't depend on the words before.
        self.apart = not any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(model.get_piece_size()))

    def alone(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, self.kind) for ids in self.model.encode(texts, num_threads=1)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; one is cut into words if no spaces follow each other."""
        if self.held > REMEMBERED:
            self.clear()
            self.held = 0
        words = [t.split(" ") if self.apart and "  " not in f" {t} " else None for t in texts]
        new = [*set(chain.from_iterable(w for w in words if w)) - self.keys()]
        self.update(zip(new, (ids.tobytes() for ids in self.alone(new))))
        self.held += sum(map(len, new))
        whole = iter(self.alone([t for t, w in zip(texts, words) if w is None]))
        return [next(whole) if w is None else np.frombuffer(b"".join(map(self.__getitem__, w)), self.kind) for w in words]


class Encoders:
    """Both tokenizers; special tokens in a text are plain text to them."""

    def __init__(self, spec: str, model: bytes):
        found, characters = json.loads(spec), byte_characters()
        special = {t["id"] for t in found["added_tokens"]}
        ranks = {bytes(characters[c] for c in t): i for t, i in found["model"]["vocab"].items() if i not in special}
        self.first = tiktoken.Encoding("first", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        by_id = {i: t for t, i in ranks.items()}
        self.a = Vocabulary([by_id.get(i, b"") for i in range(max(by_id) + 1)])
        pieces = range(self.second.get_piece_size())
        self.b = Vocabulary([bytes([int(self.second.id_to_piece(i)[3:5], 16)]) if self.second.is_byte(i) else self.second.id_to_piece(i).replace("▁", " ").encode() for i in pieces])

        self.pairs = len(self.a.sizes) * len(self.b.sizes)
        self.words = Words(self.second, self.b.kind)

    def pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """One number for an id of each kind; the first is its quotient by the size of the second vocabulary."""
        return a * len(self.b.sizes) + b

    def encode_known(self, texts: list[str], second: list[np.ndarray]) -> list[np.ndarray]:
        """The first kind's ids of the texts that have ids of the second; none for the others."""
        return [self.first.encode_to_numpy(f" {t}", disallowed_special=()) if len(ids) else np.zeros(0, np.uint32) for t, ids in zip(texts, second)]

    def encode_second(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; none where they don't stand for exactly its bytes after a space."""
        return [ids if self.b.join(ids) == f" {text}".encode() else ids[:0] for ids, text in zip(self.words.encode(texts), texts)]


@lru_cache(maxsize=2)
def load(spec: str, model: bytes) -> Encoders:
    """The tokenizers of a worker, made once from the content of their files."""
    return Encoders(spec, model)


class Groups(NamedTuple):
    """The groups of some texts: which one each token is in, and how many tokens of each kind it has."""

    a: np.ndarray
    b: np.ndarray
    size_a: np.ndarray
    size_b: np.ndarray


def tokens_before(ends: np.ndarray, size: int) -> np.ndarray:
    """For each byte, how many tokens have ended before it."""
    return np.cumsum(np.bincount(ends, minlength=size + 1)[:size], dtype=np.int32)


def align(end_a: np.ndarray, end_b: np.ndarray) -> Groups:
    """Group tokens by the ends of their byte ranges; both kinds cover the same bytes without a gap."""
    count, size = len(end_a), int(end_a[-1])
    over_a, over_b = tokens_before(end_b, size)[end_a - 1], tokens_before(end_a, size)[end_b - 1]
    last = end_b[over_a] == end_a  # ends a group: nothing overlaps it and reaches farther
    following = np.concatenate([np.where(last, np.arange(count, dtype=np.int32), count + over_a), over_b])
    while True:
        farther = following[following]
        if (farther == following).all():
            break
        following = farther
    group = (np.cumsum(last) - 1)[following]
    a, b = group[:count], group[count:]
    return Groups(a, b, np.bincount(a), np.bincount(b))


def links(ids_a: np.ndarray, ids_b: np.ndarray, groups: Groups) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of ids of each group: (group, id a, id b, links); a long group of few ids stays small."""

    def distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        key, count = np.unique(group << 24 | ids, return_counts=True)
        return key >> 24, key & 0xFFFFFF, count

    group_a, a, count_a = distinct(groups.a, ids_a)
    group_b, b, count_b = distinct(groups.b, ids_b)
    size = np.bincount(group_b, minlength=len(groups.size_b))
    times, first = size[group_a], (np.cumsum(size) - size)[group_a]
    own = np.repeat(np.arange(len(a)), times)
    other = np.arange(len(own)) + np.repeat(first - np.cumsum(times) + times, times)
    return group_a[own], a[own], b[other], count_a[own] * count_b[other]


class Piece(NamedTuple):
    """Some neighbouring groups of a list of texts."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    groups: Groups
    text: np.ndarray
    """The text of each group."""


def pieces(encoders: Encoders, ids_a: list[np.ndarray], ids_b: list[np.ndarray], together: int = TOGETHER) -> Iterator[Piece]:
    """Align the tokens of some texts, a bounded number at a time."""
    ends = np.cumsum([len(ids) for ids in ids_a])
    row = 0
    while row < len(ids_a):
        last = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + together, side="right")))
        yield from _pieces(encoders, ids_a[row:last], ids_b[row:last], together, row)
        row = last


def _pieces(encoders: Encoders, ids_a: list[np.ndarray], ids_b: list[np.ndarray], together: int, row: int) -> Iterator[Piece]:
    """The same for a few texts, the first of which is number ``row``; a longer one is cut where tokens of both kinds end."""
    a, b = np.concatenate(ids_a), np.concatenate(ids_b)
    end_a, end_b = np.cumsum(encoders.a.sizes[a]), np.cumsum(encoders.b.sizes[b])
    text_end = np.cumsum([len(ids) for ids in ids_a])
    first_a = first_b = at = 0
    while first_a < len(a):
        last_a = min(len(a), first_a + together)
        while end_b[last_b := np.searchsorted(end_b, end_a[last_a - 1])] != end_a[last_a - 1]:
            last_a += 1
        groups = align(end_a[first_a:last_a] - at, end_b[first_b : last_b + 1] - at)
        begin = first_a + np.cumsum(groups.size_a) - groups.size_a
        text = row + np.searchsorted(text_end, begin, side="right")
        yield Piece(a[first_a:last_a].astype(np.int64), b[first_b : last_b + 1].astype(np.int64), groups, text)
        first_a, first_b, at = last_a, last_b + 1, end_a[last_a - 1]


def group_texts(encoders: Encoders, piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """The groups as ``a1,a2|b1;``, as bytes one after the other, and how many bytes each has."""
    a, b, size_a, size_b = piece.groups
    before_a, before_b = np.cumsum(size_a), np.cumsum(size_b)
    width = max(encoders.a.width, encoders.b.width)
    rows = np.full((len(a) + len(b), width + 1), ord(" "), np.uint8)
    rows[:, -1] = ord(",")
    rows[np.arange(len(a)) + (before_b - size_b)[a], width - encoders.a.width : -1] = encoders.a.digits[piece.ids_a]
    rows[np.arange(len(b)) + before_a[b], width - encoders.b.width : -1] = encoders.b.digits[piece.ids_b]
    ends = before_a + before_b
    rows[ends - size_b - 1, -1] = ord("|")
    rows[ends - 1, -1] = ord(";")
    shown = rows != ord(" ")
    return rows[shown], np.add.reduceat(shown.sum(axis=1), ends - size_a - size_b)


def align_tokens(docs: DataFrame, first_file: str, second_file: str, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = (), together: int = TOGETHER) -> DataFrame:
    """Encode every text with two tokenizers, align the tokens and count over all texts how many hold each pair of ids linked.

    ``first_file`` is a byte-level BPE tokenizer in the JSON format of the tokenizers library and
    gets a space before the text, ``second_file`` a sentencepiece model that adds one itself.
    Both lie on the machine that starts the job; their content, of fixed size, is broadcast.

    One row per row of ``docs``: the id, the columns ``keep``, the numbers of tokens ``n_a`` and
    ``n_b``, of groups and of links; ``n_best``, the links that no other of their first id
    beats in documents; ``count_sum``, the documents of all links added up; and ``groups``, such
    as ``5,7|3;9|4,1``.  Texts that are null or empty, or that a tokenizer can't give back
    byte for byte, have no tokens: zeros and an empty text.  Equal rows count as documents
    of their own; other columns are ignored.  ``together`` tokens are aligned at once.
    """
    with open(first_file, encoding="utf-8") as one, open(second_file, "rb") as two:
        files = docs.sparkSession.sparkContext.broadcast((one.read(), two.read()))
    names = [id_col, *(c for c in keep if c != id_col)]

    def encode(batch: pa.RecordBatch) -> dict:
        """The texts as tokens of the second kind, then a row for each pair of ids that the block links."""
        encoders = load(*files.value)
        texts = [t or "" for t in batch["__text"].to_pylist()]
        ids_b = encoders.encode_second(texts)
        ids_b = [ids if text else ids[:0] for ids, text in zip(ids_b, texts)]
        ids_a = encoders.encode_known(texts, ids_b)
        found = [np.zeros(0, np.int64)]
        for piece in pieces(encoders, ids_a, ids_b, together):
            group, a, b, _ = links(piece.ids_a, piece.ids_b, piece.groups)
            found.append(np.unique(piece.text[group] * encoders.pairs + encoders.pair(a, b)))
        held = np.sort(np.concatenate(found), kind="stable")  # only a text cut in two can repeat a pair
        pair, count = np.unique(held[np.diff(held, prepend=-1) > 0] % encoders.pairs, return_counts=True)
        blank, block = len(pair), uuid.uuid4().int >> 65
        rows = {c: pa.concat_arrays([batch[c], pa.nulls(blank, batch[c].type)]) for c in names}
        tokens = pa.array([ids.tobytes() for ids in ids_b] + [None] * blank, pa.binary())
        nothing = np.zeros(len(texts), np.int64)
        return rows | {"__block": np.full(len(tokens), block), "__tokens": tokens, "__a": np.append(nothing, pair // len(encoders.b.sizes)), "__pair": np.append(nothing, pair), "__count": np.append(nothing, count)}

    columns = ", ".join(f"`{c}` {type_of(docs, c)}" for c in names)
    texts = docs.select(*names, F.col(text_col).cast("string").alias("__text"))
    both = written(map_batches(texts, encode, f"{columns}, __block bigint, __tokens binary, __a bigint, __pair bigint, __count bigint"), "token-blocks")

    asked = both.where("__tokens is null").select("__block", "__a", "__pair", "__count")
    held = asked.groupBy("__a", "__pair").agg(F.sum("__count").alias("documents"))
    most = held.groupBy("__a").agg(F.max("documents").alias("most"))
    known = held.join(most, "__a").select("__pair", "documents", (F.col("documents") == F.col("most")).alias("best"))
    answers = asked.select(F.col("__block").alias("__asker"), "__pair").join(known, "__pair")

    def finish(block: pa.Table, answers: pa.Table) -> pa.Table:
        encoders = load(*files.value)
        order = np.argsort(answers["__pair"].to_numpy())
        pairs, documents, best = (answers[c].to_numpy()[order] for c in ("__pair", "documents", "best"))
        ids_b = [np.frombuffer(t, encoders.b.kind) for t in block["__tokens"].to_pylist()]
        ids_a = encoders.encode_known([encoders.b.join(ids)[1:].decode() for ids in ids_b], ids_b)
        out = {c: np.zeros(len(ids_b), np.int64) for c in ("n_groups", "n_links", "n_best", "count_sum")}
        shown: list[list[bytes]] = [[] for _ in ids_b]
        for piece in pieces(encoders, ids_a, ids_b, together):
            group, a, b, count = links(piece.ids_a, piece.ids_b, piece.groups)
            text, at = piece.text[group], np.searchsorted(pairs, encoders.pair(a, b))
            out["n_groups"] += np.bincount(piece.text, minlength=len(ids_b))
            for name, weight in (("n_links", count), ("n_best", count * best[at]), ("count_sum", count * documents[at])):
                np.add.at(out[name], text, weight)
            data, size = group_texts(encoders, piece)
            first = np.flatnonzero(np.diff(piece.text, prepend=-1))
            ends = np.cumsum(np.add.reduceat(size, first)).tolist()
            for row, begin, end in zip(piece.text[first].tolist(), [0, *ends], ends):
                shown[row].append(data[begin:end].tobytes())
        counts = {"n_a": pa.array(map(len, ids_a), pa.int64()), "n_b": pa.array(map(len, ids_b), pa.int64())}
        pa.default_memory_pool().release_unused()  # the worker stays for later tasks
        return pa.table({c: block[c] for c in names} | counts | out | {"groups": pa.array([b"".join(s)[:-1].decode() for s in shown], pa.string())})

    blocks = both.where("__tokens is not null").select(*names, "__block", "__tokens").groupBy("__block")
    numbers = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint"
    return blocks.cogroup(answers.groupBy("__asker")).applyInArrow(finish, f"{columns}, {numbers}, groups string")
