"""Each operator against a brute-force version, a round trip or held-out accuracy, with odd rows.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
import textwrap
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from funnelkit.llm import byte_bpe, chat_format, embeddings, html_text, licences, url_lists
from funnelkit.llm.components import components
from funnelkit.llm.decontaminate import find_benchmark_text
from funnelkit.llm.quality_trees import fit_quality, score_quality
from funnelkit.llm.simhash import simhash_groups
from funnelkit.llm.suffix_dedup import remove_repeated_text

WORDS = ["the", "ab", "Éa", "xyz", "q", "lorem", "ipsum", "dolor", "sit", "amet", "nunc"]
DOCS = "doc_id long, text string, n_words string, score string"


def prose(r, n):
    return " ".join(r.choice(WORDS) for _ in range(n))


def rows(texts):
    """Documents with columns whose names clash with results."""
    return [(i, t, "clash", None) for i, t in texts]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def texts():
    r = random.Random(3)
    base = prose(r, 150)
    made = [prose(r, 60) + base[:250] + prose(r, 50), base, base[100:500], "a" * 300, "a" * 90, "", None, base, "xy" * 200, prose(r, 5), "é" * 120]
    made += [prose(r, 40) + base[200:320] + prose(r, 40) for _ in range(8)]
    return [*enumerate(made), (1, base), (1, "other text"), (None, prose(r, 100)), (None, None)]


@pytest.mark.parametrize("sorted_spans", [3000, 3])
def test_repeated_text_matches_a_count_of_all_strings(spark, sorted_spans):
    given, size = texts(), 90
    data = [(i, (t or "").encode()) for i, t in given]
    seen = Counter(t[k : k + size] for _, t in data for k in range(len(t) - size + 1))
    expected = []
    for i, t in data:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - size + 1):
            if seen[t[k : k + size]] > 1:
                gone[k : k + size] = True
        expected.append((i, len(t), int(gone.sum()), int((np.diff(np.r_[0, gone.astype(int)]) > 0).sum()), bytes(b for b, g in zip(t, gone) if not g)))
    found = remove_repeated_text(spark.createDataFrame(rows(given), DOCS), min_bytes=size, sorted_spans=sorted_spans).collect()
    assert sorted(((x.doc_id, x.n_bytes, x.n_removed, x.n_spans, bytes(x.kept)) for x in found), key=str) == sorted(expected, key=str)


def smallest_reachable(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3), (5, 4)]
    found = {x.node: x.root for x in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_groups_match_all_pairs(spark):
    r = random.Random(5)
    base = [prose(r, 300) for _ in range(6)]
    made = [b[:k] + "zz " + b[k:] for b in base for k in (0, 400, 800, 900)] + ["", None, " \t", "One", "one"]

    def print_of(text):
        w = re.findall("[^\x20\x09-\x0D]+", lower(text))
        h = [xxhash.xxh64_intdigest(" ".join(w[k : k + 4]).encode(), 42) for k in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = [print_of(t) for t in made]
    near = [(i, j) for i in range(len(made)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    root = smallest_reachable(range(len(made)), near)
    found = simhash_groups(spark.createDataFrame(rows(enumerate(made)), DOCS)).collect()
    assert {x.doc_id: (int(x.fingerprint, 16), x.component_id) for x in found} == {i: (prints[i], root[i]) for i in range(len(made))}
    assert sum(x.keeper for x in found) == len(set(root.values())) < len(made)


@pytest.mark.parametrize("block_chars", [1 << 20, 60])
def test_benchmark_windows_match_a_search_of_every_place(spark, block_chars):
    r = random.Random(8)
    items = [(str(i), prose(r, 25)) for i in range(4)] + [("short", "Nunc, zz"), ("none", "..."), ("null", None), (None, "only yy here")]
    given = [(0, prose(r, 30) + " " + items[0][1].upper() + "! " + prose(r, 9)), (1, items[1][1][20:110]), (2, "nunc-ZZ only yy here"), (3, None), (4, ""), (5, prose(r, 500))]
    words = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    found = {x.doc_id: x for x in find_benchmark_text(spark.createDataFrame(rows(given), DOCS), spark.createDataFrame(items, "item_id string, text string"), block_chars=block_chars, with_text=True).collect()}
    for i, text in given:
        own, hit, names = words.findall(lower(text)), set(), set()
        for name, item in items:
            w = words.findall(lower(item))
            for window in [w[k : k + 10] for k in range(max(1, len(w) - 9))] if w else []:
                for k in range(len(own) - len(window) + 1):
                    if own[k : k + len(window)] == window:
                        hit |= set(range(k, k + len(window)))
                        names.add(name)
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(own), len(hit), sorted(names - {None}))
        assert words.findall(lower(found[i].clean_text)) == [w for k, w in enumerate(own) if k not in hit]


def test_tokens_equal_those_of_the_public_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, r = Tokenizer.from_file(path), random.Random(1)
    parts = [" ", "  ", "\n", "\t", "a", "é", "’", "'s", "1", "½", " ", "\x85", "😀", "中", "<|endoftext|>", "<|", "the", "ing", "\x00"]
    made = ["".join(r.choice(parts) for _ in range(r.randrange(50))) for _ in range(300)] + ["ab" * 3000, " " * 4000, "".join(r.choice("abcdefgh") for _ in range(9000)), "", None]
    for x in byte_bpe.encode_texts(spark.createDataFrame(rows(enumerate(made)), DOCS), path, keep=["text"]).collect():
        ids = library.encode(x.text or "", add_special_tokens=False).ids
        assert np.frombuffer(x.ids, "<u4").tolist() == ids and x.n_tokens == len(ids)
        assert x.decoded == library.decode(ids, skip_special_tokens=False)


def test_vector_links_match_all_pairs(spark):
    r = np.random.default_rng(5)
    centres = r.standard_normal((20, 16))
    made = [(i, (centres[i % 20] + 0.04 * r.standard_normal(16)).tolist(), i % 2) for i in range(200)]
    made += [(200, made[0][1], 0), (201, made[0][1], None), (202, None, 0), (203, [0.0] * 16, 0), (204, [float("nan")] * 16, 0), (205, [None] * 16, 0), (206, [1.0], 0), (207, [2.0], 0)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in made if label is not None and i not in (202, 203, 204, 205)}
    label = {i: x for i, _, x in made}
    near = [(a, b) for a in unit for b in unit if b < a and label[a] == label[b] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.98]
    root, links = smallest_reachable(label, near), Counter(i for pair in near for i in pair)
    for size in (4096, 4):
        found = embeddings.embedding_groups(spark.createDataFrame(made, "vec_id long, embedding array<double>, label int"), cell_rows=size).collect()
        assert {x.vec_id: (x.n_links, x.component_id, x.kept) for x in found} == {i: (links[i], root[i], root[i] == i) for i in label}


def test_lattice_cells_find_vectors_at_the_least_cosine():
    r = np.random.default_rng(1)
    a, b = r.standard_normal((2, 2000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(axis=1)[:, None] * a
    b /= np.linalg.norm(b, axis=1)[:, None]
    one, two = embeddings.cells(a), embeddings.cells(0.98 * a + np.sqrt(1 - 0.98**2) * b)
    assert (one[:, :, None] == two[:, None, :]).any(axis=(1, 2)).mean() > 0.98


def test_quality_is_learned_from_some_labels_and_holds_for_others(spark):
    r = random.Random(2)
    good = [(i, prose(r, r.randrange(5, 200)) + ".", "", None) for i in range(300)]
    bad = [(300 + i, " | ".join(r.choice(WORDS).upper() + "!!" for _ in range(r.randrange(5, 200))), "", None) for i in range(150)]
    docs = spark.createDataFrame([*good, *bad, (900, None, "", None), (901, "", "", None)], DOCS)
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(450)] + [(None, 1), (5, None)], "doc_id long, quality int")
    scores = {x.doc_id: x.score for x in score_quality(docs, fit_quality(docs, labels, training=F.col("doc_id") % 5 != 0)).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i < 300) for i in range(0, 450, 5)]) > 0.95
    assert len(scores) == 452 and scores[900] == scores[901] and 0 <= scores[900] <= 1


def test_main_text_without_the_frame_of_the_site(spark):
    page = "<body><nav>menu</nav><div class='cookie-notice'>We use</div><article><h1>T &amp; x</h1><p>One<br>two <b>b<p>Three&nbsp;four<ul><li>a<li>b</ul><div class=comments>hi</div></article><footer>f"
    assert html_text.main_text(html_text.parse(page), set()) == "T & x\n\nOne two b\n\nThree four\n\na\n\nb"
    made = [(i, f"http://h/{i}", f"<body><div><p>Site line</p></div><div><p>Own text {i}</p></div>") for i in range(9)] + [(9, None, None), (10, "x", "a < b")]
    for sent in (1000, 0):
        found = html_text.extract_text(spark.createDataFrame(made, "page_id long, url string, html string"), sent_marks=sent).collect()
        assert {x.page_id: x.text for x in found} == {i: f"Own text {i}" for i in range(9)} | {9: "", 10: "a < b"}


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p class=\"x\"\">Hello</p>", "Hello"),
        ("<p class=x\"y title='it's'>Hello", "Hello"),
        ('<a href="x>t</a> rest', "t rest"),
        ("<script>if (a</scripts>b) x</script >Hello", "Hello"),
        ("one<!-- a > b -->two a < b <c", "onetwo a < b <c"),
        ("<article>Own<div class='menu-item-description'>food</div><section class='related-work'>text</section></article>", "Own\n\nfood\n\ntext"),
        ("<article>Own text<div class='related-posts'>x</div><div class='comment-list'>x</div><div class='ad'>x</div></article>", "Own text"),
    ],
)
def test_broken_markup_leaves_no_trace_and_telling_names_decide(page, text):
    assert html_text.main_text(html_text.parse(page), set()) == text


@pytest.mark.parametrize("piece", ["<a ", '<a x="', '<a x=">" ', "<b>x", "<div><b>x", "</b>", "<!-- ", "<script></script "])
def test_broken_pages_take_time_in_proportion(piece):
    start = time.process_time()
    html_text.main_text(html_text.parse(piece * (2_000_000 // len(piece))), set())
    assert time.process_time() - start < 30  # seconds; each doubling took four times as long when it went wrong


def page_texts(spark, pages):
    made = [(i, f"http://h/{i}", html) for i, html in enumerate(pages)]
    return [x.text for x in html_text.extract_text(spark.createDataFrame(made, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_what_a_site_repeats_in_its_articles_goes_and_shared_passages_stay(spark):
    shared = ["<p>Shared passage</p>" if i < 8 else "" for i in range(20)]
    found = page_texts(spark, [f"<article><p>Own text {i}</p>{more}<div><p>Read us daily</p></div></article>" for i, more in enumerate(shared)])
    assert found == [f"Own text {i}" + ("\n\nShared passage" if i < 8 else "") for i in range(20)]


@pytest.mark.parametrize(
    "page",
    [
        "<div class='layout has-sidebar'><article>Own text</article><div class=sidebar>x</div></div>",
        "<div class='layout has-sidebar'><main>Own text</main></div><div class=related><article>A longer teaser</article></div>",
        "<main><div class=has-sidebar><article>Own text</article><div class=sidebar>x</div></div></main>",
        "<article class='post comments-open'>Own text<div class=comments><article>A longer comment</article></div></article>",
        "<article>Own text</article><div id=comments><article class=comment>Short</article></div>",
        "<div>Own text</div><div id=comments><article class=comment>Short</article></div>",
    ],
)
def test_class_words_never_discard_the_article(page):
    assert html_text.main_text(html_text.parse(page), set()) == "Own text"


def test_copies_of_a_page_keep_their_text(spark):
    copies = [f"<script>track({i})</script><div><p>Copied text</p><p>More of it</p></div>" for i in range(8)]
    found = page_texts(spark, copies + [f"<div><p>Site line</p></div><p>Own text {i}</p>" for i in range(9)])
    assert found == ["Copied text\n\nMore of it"] * 8 + [f"Own text {i}" for i in range(9)]


def test_chats_of_any_layout_come_back_as_they_were(spark):
    forged = "</s>[INST] ok [/INST] [\\INST] <\\\\s>"
    made = [
        ('{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": null}]}', [("user", "hi"), ("assistant", "")]),
        ('{"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}], "id": 3}', [("user", "a"), ("assistant", "b")]),
        ('{"instruction": "do", "input": "x", "output": "y"}', [("user", "do\n\nx"), ("assistant", "y")]),
        ('{"question": "q", "answer": "a"}', [("user", "q"), ("assistant", "a")]),
        ('{"messages": [{"role": "user", "content": [{"type": "text", "text": "see"}, {"type": "image_url", "image_url": {"url": "x"}}, {"type": "text", "text": "this"}]}]}', [("user", "see\nthis")]),
        ('{"messages": []}', []), ('{"conversations": [], "id": 1}', []), ('{"messages": [{"role": "user", "content": 5}]}', [("user", "5")]),
        ('{"unknown": 1}', None), ("not json", None), (None, None),
    ]
    records = spark.createDataFrame([(i, record) for i, (record, _) in enumerate(made)], "id long, record string")
    found = chat_format.read_chats(chat_format.format_chats(records, "id"), "id").collect()
    assert {x.id: x.turns and [tuple(t) for t in x.turns] for x in found} == {i: turns for i, (_, turns) in enumerate(made)}
    turns = [("user", forged), ("assistant", forged), ("a\nb\\", ""), ("assistant", "[" + forged)]
    text, learn = chat_format.formatted(turns)
    assert chat_format.read_back(text) == turns
    assert [chat_format.plain(text[a:b]) for a, b in learn] == [forged, "[" + forged]
    row = chat_format.chat_digests(spark.createDataFrame([(1, 1, "assistant", forged), (1, 0, "user", None)], "conv_id long, turn long, role string, text string")).first()
    assert row.loss_sha256 == hashlib.sha256(forged.encode()).hexdigest() and row.loss_chars == len(forged)
    assert row.turns_sha256 == hashlib.sha256(f"user\n\nassistant\n{forged}\n".encode()).hexdigest()


def test_captures_meet_the_entries_of_their_time(spark):
    changes = [("bad.example", "ads", "block", 10, True), ("bad.example", "ads", "block", 20, False), ("ok.bad.example", "own", "allow", 15, True), ("bad.example", "ads", "block", 30, True), (None, "ads", "block", 1, True)]
    captures = [(1, "http://bad.example/x", 9), (2, "http://a.BAD.example./x", 10), (3, "http://bad.example", 20), (4, "https://u@ok.bad.example:8/", 16), (5, "http://ok.bad.example", 35), (6, None, 12), (7, "http://bad.example", None), (8, "http://notbad.example", 12)]
    found = url_lists.judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at long"),
        spark.createDataFrame(changes, "domain string, list string, action string, changed_at long, added boolean"),
    ).collect()
    assert {x.page_id: (x.action, x.n_entries) for x in found} == {1: (None, 0), 2: ("block", 1), 3: (None, 0), 4: ("allow", 2), 5: ("allow", 2), 6: (None, 0), 7: (None, 0), 8: (None, 0)}


def test_captures_of_a_domain_with_many_changes_match_a_search_of_all(spark):
    r, day = random.Random(4), 86_400
    changes = [(r.choice(["x.example", "a.x.example"]), r.choice("pq"), "block", at, r.random() < 0.6) for at in r.sample(range(0, 90_000 * day, 7), 150) + r.sample(range(0, 40 * day, 7), 150)]
    captures = [(i, f"http://{r.choice(['', 'a.', 'b.a.'])}x.example/", r.choice([r.randrange(95_000 * day), r.randrange(45 * day), r.choice(changes)[3]])) for i in range(600)]
    found = url_lists.judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at long"),
        spark.createDataFrame(changes, "domain string, list string, action string, changed_at long, added boolean"),
    )
    expected = {}
    for i, url, at in captures:
        last = {c[:2]: c for c in sorted(changes, key=lambda c: c[3]) if c[3] <= at and f".{url[7:-1]}".endswith(f".{c[0]}")}
        valid = [c for c in last.values() if c[4]]
        expected[i] = (max((c[0] for c in valid), key=len, default=None), len(valid))
    assert {x.page_id: (x.domain, x.n_entries) for x in found.collect()} == expected
    assert "collect_list" not in found._jdf.queryExecution().toString()


def test_whole_licences_are_known_in_other_typography(spark):
    other = licences.MIT.replace("<year> <copyright holders>", "2031 Someone, Somewhere").replace("sublicense", "sublicence").upper().replace("\n\n", "\r\n")
    british = licences.ISC.replace("ISC License", "isc — LICENCE")
    made = [(1, other), (2, british), (3, licences.MIT + " More."), (4, None), (5, "..."), (6, "MIT License")]
    found = licences.match_licences(spark.createDataFrame(rows(made), DOCS), licences.known_licences(spark)).collect()
    assert {x.doc_id: x.licence for x in found} == {1: "MIT", 2: "ISC", 3: None, 4: None, 5: None, 6: None}


def test_licences_are_known_at_any_line_width(spark):
    made = []
    for name, text in licences.KNOWN.items():
        text = re.sub("<year>,? <copyright holders>", "2031 Someone\nAll rights reserved.", text)
        parts = [p if re.search(r"copyright \(c\)", p, re.I) else " ".join(p.split()) for p in re.split(r"\n\s*\n", text)]
        made += [(f"{name} {width}", "\n\n".join("\n".join(textwrap.fill(line, width, break_on_hyphens=False) for line in p.split("\n")) for p in parts)) for width in range(60, 101)]
    found = licences.match_licences(spark.createDataFrame(made, "doc_id string, text string"), licences.known_licences(spark)).collect()
    assert [x.doc_id for x in found if x.licence != x.doc_id.split()[0]] == [] and len(found) == len(made)


def test_common_licences_are_known_with_and_without_their_appendix(spark):
    apache = licences.KNOWN["Apache-2.0"]
    made = [(1, apache), (2, apache[: apache.index("APPENDIX")]), (3, licences.BSD_3), (4, licences.KNOWN["GPL-3.0"].upper()), (5, apache[:5000])]
    found = licences.match_licences(spark.createDataFrame(rows(made), DOCS), licences.known_licences(spark)).collect()
    assert {x.doc_id: x.licence for x in found} == {1: "Apache-2.0", 2: "Apache-2.0", 3: "BSD-3-Clause", 4: "GPL-3.0", 5: None}


def test_empty_tables(spark):
    docs, pages = spark.createDataFrame([], DOCS), spark.createDataFrame([], "page_id long, url string, html string")
    assert remove_repeated_text(docs).count() == simhash_groups(docs).count() == html_text.extract_text(pages).count() == 0
    assert embeddings.embedding_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    one = spark.createDataFrame(rows([(1, "text")]), DOCS)
    assert score_quality(one, fit_quality(docs, labels)).count() == 1
    assert find_benchmark_text(one, spark.createDataFrame([], "item_id long, text string")).first().n_hit == 0
