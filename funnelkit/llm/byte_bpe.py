"""Byte-level BPE encoding as a streaming transducer, and decoding back to text.

Merging decides tokens from the whole of a word, but text that follows can only
change tokens near the end.  How far back it can reach follows from the merge list
(``lookahead``), so a token that ends further back is final and leaves at once.
A word of any length then needs a buffer of constant size.

The merge list comes from a tokenizer file in the JSON format of the tokenizers
library, with a byte-level pre-tokenizer and decoder.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.shared import map_batches, type_of

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
"""How byte-level tokenizers cut text into words before merging."""
REMEMBERED = 200_000
"""Words whose tokens a worker remembers before it starts anew."""
BLOCK = 1 << 16
TOGETHER = 1 << 21
"""Characters of text whose new words are merged together."""
NO_RULE = 1 << 62


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary: printable ones for themselves, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Merges(dict):
    """The tokens of a word, packed as little-endian 32-bit ids; merged on first use."""

    def __init__(self, spec: dict):
        characters, model = byte_characters(), spec["model"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        as_bytes = {t: bytes(characters[c] for c in t) for t in model["vocab"] if t not in self.special}
        self.bytes_of = {model["vocab"][t]: b for t, b in as_bytes.items()} | {i: t.encode() for t, i in self.special.items()}
        single = {b: model["vocab"][t] for t, b in as_bytes.items() if len(b) == 1}
        self.first = [single[bytes([b])] for b in range(256)]
        self.rules: dict[tuple[int, int], int] = {}  # the rule's place in the list, then the new token
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        for rank, (a, b) in enumerate(pairs):
            self.rules[model["vocab"][a], model["vocab"][b]] = rank << 32 | model["vocab"][a + b]
        # The same rules as sorted arrays, to look up many pairs at once.
        keys = np.array([a << 32 | b for a, b in self.rules], np.int64)
        order = np.argsort(keys)
        self.pairs, self.results = keys[order], np.array([*self.rules.values()], np.int64)[order]
        self.lookahead = sufficient_lookahead([(as_bytes[a], as_bytes[b]) for a, b in pairs])

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        ids = np.array([*self.stream(data)] if len(data) > self.lookahead else self.merged(data), "<u4").tobytes()
        if len(data) <= self.lookahead:
            self[word] = ids
        return ids

    def _rules_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.results[at], NO_RULE)

    def learn(self, words: list[str]) -> None:
        """Merge many words at once, a rule of each in every step, and remember their tokens."""
        data = [w.encode() for w in words]
        sizes = np.array([len(d) for d in data])
        word = np.repeat(np.arange(len(data)), sizes)
        token = np.array(self.first, np.int64)[np.frombuffer(b"".join(data), np.uint8)]
        rule = np.full(len(token), NO_RULE)
        inside = np.flatnonzero(word[:-1] == word[1:])
        rule[inside] = self._rules_of(token[inside], token[inside + 1])
        done = []
        while len(token):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.repeat(np.minimum.reduceat(rule, first), np.diff(np.append(first, len(word))))
            over = best == NO_RULE
            if over.any():
                done.append((word[over], token[over]))
                word, token, rule, best = word[~over], token[~over], rule[~over], best[~over]
            at = np.flatnonzero(rule == best)
            if not len(at):
                continue
            at = at[np.concatenate([[True], word[at][1:] != word[at][:-1]])]
            token[at] = best[at] & 0xFFFFFFFF
            kept = np.ones(len(token), bool)
            kept[at + 1] = False
            at -= np.arange(len(at))  # each word before has lost one token
            word, token, rule = word[kept], token[kept], rule[kept]
            for left in (at - 1, at):
                left = left[left >= 0]
                right = np.minimum(left + 1, len(word) - 1)
                rule[left] = np.where((word[left] == word[right]) & (left < right), self._rules_of(token[left], token[right]), NO_RULE)
        word, token = (np.concatenate(x) for x in zip(*done))
        packed = token[np.argsort(word, kind="stable")].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(data)))).tolist()
        self.update(zip(words, (packed[a:b] for a, b in zip([0, *ends], ends))))

    def merged(self, data: bytes) -> list[int]:
        """The tokens of a short stretch: the earliest rule first, from the left."""
        ids = [self.first[b] for b in data]
        if len(ids) > 64:
            return self._merged_by_heap(ids)
        rule, none = self.rules.get, len(self.rules) << 32
        ranks = [rule(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            ids[at] = best & 0xFFFFFFFF
            del ids[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rule((ids[at - 1], ids[at]), none)
            if at < len(ranks):
                ranks[at] = rule((ids[at], ids[at + 1]), none)
        return ids

    def _merged_by_heap(self, ids: list[int]) -> list[int]:
        after, before = [*range(1, len(ids) + 1)], [*range(-1, len(ids) - 1)]
        heap = [(self.rules[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.rules]
        heapify(heap)
        while heap:
            rule, at, pair = heappop(heap)
            right = after[at]
            if right >= len(ids) or (ids[at], ids[right]) != pair:
                continue
            ids[at], ids[right], after[at] = rule & 0xFFFFFFFF, -1, after[right]
            if after[at] < len(ids):
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < len(ids) and (key := (ids[left], ids[after[left]])) in self.rules:
                    heappush(heap, (self.rules[key], left, key))
        return [i for i in ids if i >= 0]

    def stream(self, data: bytes) -> Iterator[int]:
        """The tokens of a word of any length, each as soon as nothing that follows can change it."""
        at, size = 0, 4 * self.lookahead
        while len(data) - at > size:
            end = at + size
            for token in self.merged(data[at:end]):
                if at + len(self.bytes_of[token]) > end - self.lookahead:
                    break
                at += len(self.bytes_of[token])
                yield token
        yield from self.merged(data[at:])


def sufficient_lookahead(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """The bytes before the end of a stretch that text behind it can still change.

    A change moves to the left only when a rule takes the last token that was sure
    together with what begins right of it, and the next such rule must come later in
    the list and have a right part that begins with the token taken before.  The
    longest such chain bounds the reach.
    """
    reach: dict[bytes, int] = {}
    for left, right in reversed(merges):
        far = len(left) + reach.get(left, 0)
        for end in range(1, len(right) + 1):
            if reach.get(right[:end], 0) < far:
                reach[right[:end]] = far
    return max(reach.values(), default=1)


class ByteDecoder:
    """Turns tokens into text as they come; holds back the bytes of an unfinished character."""

    def __init__(self, bytes_of: dict[int, bytes]):
        tokens = [bytes_of.get(i, b"") for i in range(max(bytes_of) + 1)]
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.start()

    def start(self) -> None:
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def text(self, ids: np.ndarray, final: bool = False) -> str:
        sizes = self.sizes[ids]
        at = np.repeat(self.starts[ids] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return self.state.decode(self.data[at].tobytes(), final)


class Pieces(dict):
    """The tokens of a stretch that begins with a space and has no other, put together from its words."""

    def __init__(self, words: regex.Pattern, merges: Merges):
        self.words, self.merges = words, merges

    def __missing__(self, piece: str) -> bytes:
        ids = b"".join(map(self.merges.__getitem__, self.words.findall(" " + piece)))
        if len(piece) <= self.merges.lookahead:
            self[piece] = ids
        return ids


class Tokenizer:
    def __init__(self, spec: str):
        self.merges = Merges(json.loads(spec))
        self.words = regex.compile(WORDS)
        self.pieces = Pieces(self.words, self.merges)
        self.inside_blank = re.compile(r"\s \s")
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.merges.special, key=len, reverse=True))) + ")") if self.merges.special else None
        self.decoder = ByteDecoder(self.merges.bytes_of)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed as little-endian unsigned 32-bit integers."""
        out, held, size = [], [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= TOGETHER:
                out += self._encode(held)
                held, size = [], 0
        return out + self._encode(held)

    def _encode(self, texts: list[str]) -> list[bytes]:
        for memory in (self.merges, self.pieces):
            if len(memory) > REMEMBERED:
                memory.clear()
        special, known, new, drafts = self.merges.special, self.pieces.get, set(), []
        for text in texts:
            draft: list[tuple[list[str], list[bytes | None]]] = []
            for part in self.special.split(text) if self.special else [text]:
                if part in special:
                    draft.append(([], [special[part].to_bytes(4, "little")]))
                elif self.inside_blank.search(part):
                    draft.append(([], [*map(self.merges.__getitem__, self.words.findall(part))]))
                else:  # a word begins at every space that has no white space on both sides
                    first, *rest = part.split(" ")
                    draft.append(([], [*map(self.merges.__getitem__, self.words.findall(first))]))
                    found = [*map(known, rest)]
                    if None in found:
                        new.update(p for p, ids in zip(rest, found) if ids is None)
                    draft.append((rest, found))
            drafts.append(draft)
        self._learn([p for p in new if len(p) < self.merges.lookahead // 4])
        get = self.pieces.__getitem__
        return [b"".join([b"".join(found) if not rest or None not in found else b"".join([get(p) if ids is None else ids for p, ids in zip(rest, found)]) for rest, found in draft]) for draft in drafts]

    def _learn(self, pieces: list[str]) -> None:
        """Remember the tokens of short pieces, which is faster for many than one by one."""
        cut = [[" " + p] if p.isalpha() else self.words.findall(" " + p) for p in pieces]
        if words := list(set(chain.from_iterable(cut)) - self.merges.keys()):
            self.merges.learn(words)
        get = self.merges.__getitem__
        self.pieces.update(zip(pieces, [get(w[0]) if len(w) == 1 else b"".join(map(get, w)) for w in cut]))

    def decode(self, packed: bytes) -> str:
        ids = np.frombuffer(packed, "<u4")
        self.decoder.start()
        return "".join([self.decoder.text(ids[at : at + BLOCK], at + BLOCK >= len(ids)) for at in range(0, len(ids), BLOCK)])


@lru_cache(maxsize=2)
def load(spec: str) -> Tokenizer:
    """The tokenizer of a worker, made once from the text of its file."""
    return Tokenizer(spec)


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Encode every text with a byte-level BPE tokenizer and decode the tokens again.

    One row per row of ``docs``: the id, the columns ``keep``, ``n_tokens``, ``ids``
    (packed as little-endian unsigned 32-bit integers) and ``decoded``.  Special
    tokens in a text are recognised, none are added.  A null text is an empty one and
    has no tokens.  ``tokenizer_file`` lies on the machine that starts the job; its
    text, a vocabulary of fixed size, is broadcast.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    names = [id_col, *(c for c in keep if c != id_col)]

    def encode(batch: pa.RecordBatch) -> dict:
        tokenizer = load(spec.value)
        texts = [text or "" for text in batch["__text"].to_pylist()]
        packed = tokenizer.encode(texts)
        return {c: batch[c] for c in names} | {"n_tokens": pa.array([len(x) // 4 for x in packed], pa.int64()), "ids": pa.array(packed, pa.binary()), "decoded": pa.array(map(tokenizer.decode, packed), pa.string())}

    columns = ", ".join(f"`{c}` {type_of(docs, c)}" for c in names)
    return map_batches(docs.select(*names, F.col(text_col).cast("string").alias("__text")), encode, f"{columns}, n_tokens bigint, ids binary, decoded string")
