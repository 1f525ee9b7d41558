"""The conversation tree against a plain walk over all beginnings."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from matchday.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth long, a string"


def plain_tree(turns, conversations):
    """The same rows from dictionaries of whole beginnings."""
    said = {c: [] for c in conversations}
    for c, turn, role, text, *_ in sorted(turns, key=lambda r: (r[1] is not None, r[1] or 0)):
        said[c].append((role or "", text or ""))
    members = defaultdict(list)
    for c in sorted(said):
        for depth in range(len(said[c]) + 1):
            members[tuple(said[c][:depth])].append(c)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    rows = set()
    for node, found in members.items():
        below = [other for other in members if other[: len(node)] == node]
        words = sum((len(members[x]) - 1) * len(re.findall(r"[^ \t-\r]+", x[-1][1])) for x in below if x)
        ends = ",".join(str(c) for c in found if len(said[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        leaves = sum(not children[x] for x in below)
        rows.add((found[0], len(node), parent, len(found), len(children[node]), leaves, words, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


# Chat turns made up for the test.
@pytest.mark.parametrize("longest", [3, 40])
def test_tree_equals_the_plain_walk(spark, longest):
    chance, rows = random.Random(longest), []
    for c in range(60):
        for turn in range(chance.randrange(longest)):
            text = chance.choice(["yes", "yes", "yes", "no thanks", None])
            rows.append((c * 3, turn if turn or c % 2 else None, "user" if turn % 2 else None, text, 1, "x"))
    ids = [(c * 3,) for c in range(62)]
    found = prefix_trie.conversation_tree(spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame(ids, "conv_id long"))
    found = [tuple(row) for row in found.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_tree(rows, [c for c, in ids])


def test_conversation_spread_over_tasks_and_pieces(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCKS_AT_ONCE", 2)
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", 2)
    # One long conversation, made up, that five others repeat in part.
    rows = [(c, turn, "user", f"word{turn % 7} again", 0, "") for c in range(6) for turn in range(70 - 9 * (c % 4))]
    found = [tuple(row) for row in prefix_trie.conversation_tree(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(found) == 71 and set(found) == plain_tree(rows, range(6))


def test_ties_repeats_and_rows_without_a_conversation(spark):
    rows = [(1, 0, "user", "b", 0, ""), (1, 0, "user", "a", 0, ""), (2, 0, "user", "a", 0, ""), (2, 0, "user", "b", 0, ""), (None, 0, "user", "c", 0, "")]
    found = {(row.conv_id, row.depth, row.n_convs) for row in prefix_trie.conversation_tree(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(1, 0, 2), (1, 1, 2), (1, 2, 2)}
    assert not prefix_trie.conversation_tree(spark.createDataFrame([], SCHEMA)).count()
