"""Alignment of two tokenizers against a walk over every byte, and link counts against a count of all links."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from funnelkit.llm import token_alignment

DOCS = "doc_id long, text string, n_a string, groups string"


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected_groups(text, encoders, first, second):
    """The groups of one text as lists of ids, with the public libraries and one byte at a time."""
    if not text:
        return []
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    if encoders.b.join(np.array(b)) != (" " + text).encode():
        return []
    groups, i, j, at_a, at_b = [([], [])], 0, 0, 0, 0
    for byte in range(1, len((" " + text).encode()) + 1):
        if at_a < byte:
            groups[-1][0].append(a[i])
            at_a, i = at_a + int(encoders.a.sizes[a[i]]), i + 1
        if at_b < byte:
            groups[-1][1].append(b[j])
            at_b, j = at_b + int(encoders.b.sizes[b[j]]), j + 1
        if at_a == at_b == byte:
            groups.append(([], []))
    return groups[:-1]


@pytest.mark.parametrize("together", [1 << 18, 5])
def test_alignment_matches_a_walk_over_the_bytes(spark, together):
    r = random.Random(2)
    parts = [" ", "  ", "\n", "the", "ing", "tokenization", "é", "’", "😀", "中", "1", "2024", "<s>", "<|endoftext|>", "aaaaaaa", "\t", "ß", "Straße", "don't"]
    made = ["".join(r.choice(parts) for _ in range(r.randrange(1, 40))) for _ in range(120)]
    made += [made[0], "the ▁ sign", "ends in a space ", " begins with one", "\x00", "", None, "a" * 5000, "xy z" * 3000]
    first, second = Tokenizer.from_file(files()[0]), sentencepiece.SentencePieceProcessor(model_file=files()[1])
    first.encode_special_tokens = True
    encoders = token_alignment.Encoders(open(files()[0], encoding="utf-8").read(), open(files()[1], "rb").read())
    groups = [expected_groups(t, encoders, first, second) for t in made]
    links = [[(a, b) for one, two in own for a in one for b in two] for own in groups]
    held = Counter(pair for own in links for pair in set(own))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    rows = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(made)], DOCS).repartition(5)
    found = {x.doc_id: x for x in token_alignment.align_tokens(rows, *files(), together=together).collect()}
    assert len(found) == len(made)
    for i, (own, pairs) in enumerate(zip(groups, links)):
        x = found[i]
        assert x.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own), made[i]
        assert (x.n_a, x.n_b, x.n_groups) == (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own))
        assert (x.n_links, x.n_best, x.count_sum) == (len(pairs), sum(held[p] == most[p[0]] for p in pairs), sum(held[p] for p in pairs))
    assert sum(not g for g in groups) >= 3


def test_an_empty_table_and_texts_without_tokens(spark):
    assert token_alignment.align_tokens(spark.createDataFrame([], DOCS), *files()).count() == 0
    x = token_alignment.align_tokens(spark.createDataFrame([(None, None, None, None)], DOCS), *files()).first()
    assert (x.doc_id, x.n_a, x.n_links, x.groups) == (None, 0, 0, "")
