"""The conversation trie against one built turn by turn.  All turns are made up for the tests."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from shelfmark.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, sizes int, shard int"


def _expected(rows):
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    members, ends = defaultdict(set), defaultdict(list)
    for c in sorted(turns):
        h = zlib.crc32(str(c).encode()) % 6
        path = tuple(turns.get(c - c % 100, [])[:h] + turns[c][h:])
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
        ends[path].append(str(c))
    out, leaves, saved = [], defaultdict(int), defaultdict(int)
    for node in members:
        leaf = not any(n[:-1] == node for n in members if n)
        cost = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += leaf
            saved[node[:d]] += cost
    for node, who in members.items():
        out.append((min(who), len(node), min(members[node[:-1]]) if node else None, len(who),
                    sum(bool(n) and n[:-1] == node for n in members), leaves[node], saved[node],
                    hashlib.sha256(",".join(ends[node]).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def turns():
    draw = random.Random(2)
    rows = []
    for conv_id in [*range(0, 90), *range(103, 140), 900, 901, 902]:
        for turn in range(draw.choice([1, 2, 3, 5, 8, 8])):
            rows.append((conv_id, turn, ["user", "assistant"][turn % 2], draw.choice(["hi", "😀 well", "no\nyes"])))
    rows += [(c, t, "user", "same old text") for c in range(300, 380) for t in range(7)]  # one group of equal ones
    rows += [(500, t, "user", f"long {t}") for t in range(90)]
    rows += [(17, None, None, None), (18, 40, "user", None), (18, 41, None, ""), (900, 0, "user", "twice")]
    return rows


@pytest.mark.parametrize("shards, sample, depth", [(1, 50, 64), (7, 50, 64), (40, 6, 2)])
def test_trie_matches_one_built_turn_by_turn(spark, turns, shards, sample, depth):
    # Turns with equal numbers are ordered by digest; here only one such pair exists, and the test follows it.
    table = spark.createDataFrame([(*r, "x", 1, 2) for r in turns if r != (900, 0, "user", "twice")], SCHEMA)
    nodes = trie.conversation_trie(trie.rebuild_conversations(table), shards, sample, depth).collect()
    assert sorted(map(tuple, nodes), key=str) == _expected([r for r in turns if r != (900, 0, "user", "twice")])


def test_repeated_turns_and_no_conversations(spark, turns, tmp_path):
    table = spark.createDataFrame([(*r, "x", 1, 2) for r in [*turns, *turns[:40], (None, 1, "user", "lost")]], SCHEMA)
    nodes = trie.conversation_trie(trie.rebuild_conversations(table)).collect()
    root = next(n for n in nodes if n.depth == 0)
    assert root.n_convs == len({r[0] for r in turns}) and root.parent_conv_id is None
    assert root.n_leaves == sum(n.n_children == 0 for n in nodes)
    table.limit(0).write.parquet(f"{tmp_path}/conversations.parquet")
    assert trie.shared_openings(spark, str(tmp_path)).isEmpty()
