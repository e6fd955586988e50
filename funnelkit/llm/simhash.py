"""SimHash fingerprints of word shingles and the groups they form.

Fingerprints that differ in few bits are found by equality alone.  Cut into
``max_bits // 2 + 1`` segments, two fingerprints within ``max_bits`` differ by at
most one bit in one of them.  So each segment is indexed once for each of its bits
with that bit deleted; two segments a bit apart then share one such variant.  The
rows of a variant meet in one task, which verifies the whole fingerprints and
returns no more links than it takes to hold a group together.

Equal fingerprints are one row here, so copies never multiply the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.components import components
from funnelkit.llm.shared import groups_of, map_batches, row_key, type_of, utf8, written

SEED = 42
SMALL = 8
"""Rows of a variant that are compared by shifting the table against itself."""


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text: a bit is set if over half the shingle hashes set it."""
    words = text.lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts[: len(words) - last].tolist(), ends[last:].tolist())], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def deletion_variants(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """One column of keys for each bit of a fingerprint: its segment without that bit, marked with the bit's place."""
    parts = max(2, max_bits // 2 + 1)
    edges = [64 * k // parts for k in range(parts + 1)]
    keys = []
    for low, high in zip(edges, edges[1:]):
        segment = (prints >> np.uint64(low)) & np.uint64((1 << high - low) - 1)
        for bit in range(high - low):
            below = segment & np.uint64((1 << bit) - 1)
            keys.append(np.uint64(low + bit << 32) | (segment >> np.uint64(bit + 1) << np.uint64(bit)) | below)
    return np.stack(keys, axis=1)


def _tree(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that hold together what pairs within ``max_bits`` connect: each print is compared only with those not reached yet."""
    links = []
    while len(prints):
        queue, prints = [prints[0]], prints[1:]
        while queue and len(prints):
            at = queue.pop()
            near = np.bitwise_count(prints ^ at) <= max_bits
            if near.any():
                links.append((np.full(near.sum(), at), prints[near]))
                queue.extend(prints[near])
                prints = prints[~near]
    return links


def _verify(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups_of(batches, "key", 8 << 20):
            keys, prints = table["key"].to_numpy(), table["print"].to_numpy().view(np.uint64)
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            size = np.diff(np.append(first, len(keys)))
            links = [link for a, n in zip(first[size > SMALL], size[size > SMALL]) for link in _tree(prints[a : a + n], max_bits)]
            small = np.repeat(size <= SMALL, size)
            for shift in range(1, SMALL):
                near = np.flatnonzero(small[shift:] & (keys[shift:] == keys[:-shift]) & (np.bitwise_count(prints[shift:] ^ prints[:-shift]) <= max_bits))
                links.append((prints[near], prints[near + shift]))
            a, b = (np.concatenate(x) for x in zip(*links))
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0).view(np.int64)
            yield pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints (``print``: bigint) within ``max_bits`` of each other."""

    def variants(batch: pa.RecordBatch) -> dict:
        own = batch["print"].to_numpy()
        keys = deletion_variants(own.view(np.uint64), max_bits)
        return {"key": keys.ravel().view(np.int64), "print": np.repeat(own, keys.shape[1])}

    indexed = map_batches(prints.select("print"), variants, "key bigint, print bigint")
    return indexed.repartition("key").sortWithinPartitions("key").mapInArrow(_verify(max_bits), "a bigint, b bigint")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint every text and group those reachable over steps of at most ``max_bits`` differing bits.

    One row per row of ``docs``: the id, ``fingerprint`` (16 hex digits),
    ``component_id`` (the smallest id of the group), ``text_hash``, which with the id
    tells rows apart where ids repeat, and ``keeper``, true for one document of each
    group (rows equal in id and text are one document).  Texts of fewer words than a shingle
    are one shingle; null and blank texts have the fingerprint zero and form a group
    like any other.  Null ids are never the smallest unless the group has no other.
    Other columns are ignored; an empty table gives an empty result.
    """
    own = docs.select(row_key(id_col, text_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    kind = type_of(own, "doc")
    prints = written(
        map_batches(own, lambda b: {"doc": b["doc"], "print": np.array([fingerprint(t, shingle_words) for t in utf8(b["text"])], np.uint64).view(np.int64)}, f"doc {kind}, print bigint"),
        "fingerprints",
    )
    # What rows are joined to is written first: a join of two plain scans can split a group that holds very many of them.
    roots = written(components(near_links(prints.select("print").distinct(), max_bits)).withColumnRenamed("node", "print"), "roots")
    rooted = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = written(rooted.groupBy("root").agg(F.min(F.struct(F.col("doc.id").isNull(), "doc")).getField("doc").alias("one")), "keepers")
    out = rooted.join(least, "root")
    return out.select(F.col("doc.id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("one.id").alias("component_id"), "doc.text_hash", (F.col("doc") == F.col("one")).alias("keeper"))
