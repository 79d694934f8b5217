from collections import defaultdict
from hashlib import sha256
from random import Random

from tidemark.llm import conversation_trie as trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def brute_force(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
        ends[turns].append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
                     sum(not children[n] for n in below), sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
                     sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def found(spark, conversations, named=None):
    rows = [(c, n, role, text, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes = trie.conversation_trie(spark.createDataFrame(rows, TURNS), ids)
    return sorted((tuple(r) for r in nodes.collect()), key=lambda r: r[:2])


def test_nodes_equal_brute_force(spark):
    # Made-up chats of few words, so that many begin alike, with copies, beginnings of others and empty ones.
    random = Random(7)
    conversations = {c: tuple((random.choice(["user", ""]), random.choice(["", "a", "b c", "b  c d"]))
                              for _ in range(random.randint(0, 5))) for c in range(150)}
    conversations |= {200_000 + c: conversations[c % 3 + 1] for c in range(40)}
    assert found(spark, conversations) == brute_force(conversations)


def test_long_conversations_span_blocks(spark, monkeypatch):
    monkeypatch.setattr(trie, "BLOCK", 4)
    long = tuple(("user", f"turn {n}") for n in range(11))
    conversations = {1: long, 2: long[:8] + (("user", "other"),), 3: long[:4], 4: long[:3], 5: long}
    assert found(spark, conversations) == brute_force(conversations)


def test_nulls_and_empty_table(spark):
    rows = [(1, None, None, None, None), (1, 0, "user", "x", None), (2, 0, "", "", "d"), (2, 0, "", "", "d")]
    nodes = trie.conversation_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in nodes) == [(1, 0, 2), (1, 1, 2), (1, 2, 1), (2, 2, 1)]
    assert trie.conversation_trie(spark.createDataFrame([], TURNS)).collect() == []
