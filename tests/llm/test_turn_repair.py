"""Repairs against a search of all short edit lists, with odd rows.  All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from funnelkit.llm.turn_repair import Endings, repair_digests, repair_turns

SOUND = re.compile(r"(s?(ua)+)?")
TURNS = "conv_id long, turn long, role string, text string, cost string"


def cheapest(signs):
    """(cost, audit, roles) by trying every list of edits with up to three inserted turns."""
    choices = [["D"] if s == "x" else ["D", "K", "Ru", "Ra"] for s in signs]
    gaps = ["", "u", "a", "ua", "au"]
    best = None
    for edits in itertools.product(*choices):
        for more in itertools.product(gaps, repeat=len(signs) + 1):
            if sum(map(len, more)) > 3:
                continue
            roles, audit, cost = more[0], "I" * len(more[0]), 5 * sum(map(len, more))
            for sign, edit, new in zip(signs, edits, more[1:]):
                roles += "" if edit == "D" else edit[1:] or sign.lower()
                roles += new
                audit += edit[0] + "I" * len(new)
                cost += {"D": 2, "K": 0, "R": 1}[edit[0]] + (5 if edit != "D" and sign.isupper() else 0)
            if SOUND.fullmatch(roles):
                best = min(best or (cost, audit, roles), (cost, audit, roles))
    return best


def test_cheapest_edits_match_a_search_of_all():
    r, endings = random.Random(6), Endings()
    words = {"".join(r.choice("suaouaSUAOx") for _ in range(n)) for n in (0, 1, 2, 3, 4) for _ in range(60)}
    for word in sorted(words, key=lambda w: w[::-1]):
        assert endings.repair(word[::-1]) == cheapest(word)[:2], word


def test_whole_conversations_with_odd_rows(spark):
    made = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi?"), (2, "assistant", "Hello.")],
        2: [(0, "user", "Hi?"), (0, "user", "Hi?"), (4, "user", "Again!"), (5, "assistant", "Yes. \n")],
        3: [(None, None, None), (3, "assistant", "cut off")],
        4: [(7, "user", "One?")],
        None: [(1, "tool", "Hm."), (2, "assistant", "Well!")],
    }
    rows = [(i, *turn, "clash") for i, turns in made.items() for turn in turns]
    random.Random(1).shuffle(rows)
    reports, turns = repair_turns(spark.createDataFrame(rows, TURNS))
    assert {x.conv_id: tuple(x)[1:] for x in reports.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 1, 0, 2, 4, "DDKK"),
        3: (0, 1, 0, 1, 1, 4, "DD"),
        4: (0, 0, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 1, 1, "RK"),
    }
    found = {}
    for x in turns.collect():
        assert x.position == len(found.setdefault(x.conv_id, [])) + 1
        found[x.conv_id].append(f"{x.role}:{x.text}")
    assert found == {1: ["system:Be kind.", "user:Hi?", "assistant:Hello."], 2: ["user:Again!", "assistant:Yes. \n"], None: ["user:Hm.", "assistant:Well!"]}


def test_digests_of_long_missing_and_empty_conversations(spark):
    long = [(9, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}." * 50, None) for k in range(25_001)]
    rows = spark.createDataFrame([*long, (2, 0, "user", "Hi", None)], TURNS)
    found = {x.conv_id: x for x in repair_digests(rows, spark.createDataFrame([(9,), (2,), (5,), (9,)], "conv_id long")).collect()}
    kept = "\n".join(f"{role}:{text}" for _, _, role, text, _ in long[:25_000])
    assert found[9].repaired_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert found[9].cost == 2 and len(found) == 3
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(found[5])[1:] == (0, 0, 0, 0, 0, 0, "", nothing)
    assert (found[2].truncated, found[2].cost, found[2].audit, found[2].repaired_sha256) == (1, 2, "D", nothing)
    none = spark.createDataFrame([], TURNS)
    assert repair_digests(none, none).count() == 0
