"""Repair and prefix trie of conversations, on turns made up for these tests."""

import random
import re
from collections import defaultdict

import pytest

from sortlake.llm.conversation_repair import audit_conversations, repair_conversations
from sortlake.llm.conversation_trie import build_trie, turn_sequences
from sortlake.llm.digests import joined_digests
from sortlake.llm.edit_audit import Audits, Costs, cheapest_audit

TURNS = "conv_id long, turn long, role string, text string, audit string, place string"


def turns_frame(spark, rows):
    """Turns with further columns, some of whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS)


def audit_by_trying_all(turns, costs):
    found = []

    def go(at, cost, audit, roles, inserted):
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        if inserted < 2:
            for role in "ua":
                go(at, cost + costs.insert, audit + "I", roles + role, inserted + 1)
        if at < len(turns):
            role, fault = divmod(turns[at], 4)
            go(at + 1, cost + costs.delete, audit + "D", roles, 0)
            if fault < 2:
                cost += costs.keep_truncated * fault
                go(at + 1, cost, audit + "K", roles + "suax"[role], 0)
                for other in "ua":
                    go(at + 1, cost + costs.rerole, audit + "R", roles + other, 0)

    go(0, 0, "", "", 0)
    return min(found)


@pytest.mark.parametrize("costs", [Costs(), Costs(1, 1, 1, 1), Costs(2, 3, 1, 1)])
def test_audits_equal_trying_all_edits(costs):
    rng = random.Random(1)
    for _ in range(150):
        turns = bytes(rng.choice((0, 4, 4, 8, 8, 12, 5, 9, 6, 7)) for _ in range(rng.randint(0, 3)))
        assert cheapest_audit(turns, costs) == audit_by_trying_all(turns, costs)


def test_audits_compare_as_their_texts():
    rng, audits = random.Random(2), Audits()
    known = [0]
    for _ in range(300):
        known.append(audits.add(rng.choice(known[-20:]), rng.choice(b"DK")))
    for _ in range(2000):
        a, b = rng.choice(known), rng.choice(known)
        assert audits.precedes(a, b) == (audits.text(a) < audits.text(b))


def test_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 2, "assistant", "Yes"), (1, 3, "user", "So?"), (1, 3, "user", "So?"), (1, 5, "user", "Fine."),
            (2, None, None, None), (None, 1, "user", "A."), (None, 2, "assistant", "B! \n"), (3, 7, "system", "S."), (3, 8, "tool", "T."),
            (3, 9, "assistant", "U.")]
    turns = turns_frame(spark, rows)
    audits = audit_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert found == {1: (2, 0, 1, 1, 2, 7, "DDKDR"), 2: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 0, "KK"), 3: (0, 0, 0, 0, 2, 1, "KRK")}
    repaired = repair_conversations(turns, audits).collect()
    assert [(r.place, r.role, r.text) for r in repaired if r.conv_id == 3] == [(1, "system", "S."), (2, "user", "T."), (3, "assistant", "U.")]
    assert [(r.place, r.role, r.text) for r in repaired if r.conv_id == 1] == [(1, "user", "So?"), (2, "assistant", "Fine.")]
    assert not [r for r in repaired if r.conv_id == 2]
    nothing = audit_conversations(turns.limit(0))
    assert nothing.count() == repair_conversations(turns.limit(0), nothing).count() == 0


def trie_by_prefixes(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].split())
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n], saved[n]) for n, m in members.items())


@pytest.mark.parametrize("container_turns", [1, 40, 100_000])
def test_trie_equals_grouping_all_prefixes(spark, container_turns):
    rng = random.Random(3)
    shared = [("user", f"a long common beginning {i}") for i in range(12)]
    conversations = {i: [("user", rng.choice("ab")), *((rng.choice(("user", "")), rng.choice(("x y", "", "z"))) for _ in range(rng.randint(0, 4)))]
                     for i in range(60)}
    conversations |= {i: shared + [("user", str(i % 7))] * (i % 3) for i in range(60, 90)} | {90: [], 91: []}
    rows = [(c, t, *turn) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes = build_trie(turn_sequences(turns_frame(spark, rows), ids), container_turns).collect()
    assert sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens)
                  for r in nodes) == trie_by_prefixes(conversations)


def test_trie_of_odd_and_no_conversations(spark):
    turns = turns_frame(spark, [(1, None, None, None), (2, 5, "", ""), (2, 5, "", ""), (None, 1, "", "")])
    nodes = build_trie(turn_sequences(turns, turns)).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in nodes) == [(0, 1, 3), (1, 1, 3), (2, 2, 1)]
    assert build_trie(turn_sequences(turns.limit(0), turns.limit(0))).count() == 0


def test_digests_follow_keys_over_batches(spark):
    import hashlib

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    pieces = spark.createDataFrame([(i // 10, str(i)) for i in range(40)], "key long, piece string").coalesce(1)
    found = {r.key: r.sha256 for r in joined_digests(pieces, ",").collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {k: hashlib.sha256(",".join(map(str, range(10 * k, 10 * k + 10))).encode()).hexdigest() for k in range(4)}
