"""The conversation trie against one built turn by turn. All chat turns here are made up for the test."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

from quarry.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows):
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(x)] for c, x in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 4
        whole = tuple(own.get(c - c % 20, [])[:h] + own[c][h:])
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append(c)
        ends[whole].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[x] for x in children[node])
    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members)


def trie(spark, rows):
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    return sorted(tuple(-1 if x is None else x for x in r) for r in found)


def test_equals_a_trie_built_turn_by_turn(spark):
    draw = random.Random(3)
    texts = ["", None, "yes", "no way", "tell me more please", "x " * 4000]
    rows = [(c, t, draw.choice(["user", None]), draw.choice(texts[:2 + c % 5]), None)
            for c in range(0, 90) if c != 40 for t in range(draw.choice([1, 2, 3, 4, 9]))]
    rows += [(101, t, "user", f"turn {t % 7}", None) for t in range(700)] + [(102, t, "user", f"turn {t % 7}", None) for t in range(650)]
    rows += [(5, None, "user", "first", None), (5, None, "user", "before it", None), (7, 0, "user", "yes", None), (None, 1, "user", "lost", None)]
    assert trie(spark, rows + rows[:20]) == plain_trie(rows + rows[:20])


def test_no_conversations(spark):
    assert trie(spark, []) == []
