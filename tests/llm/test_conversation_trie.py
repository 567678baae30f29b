"""The conversation trie against one built turn by turn, on chats made up for the test."""

import hashlib
import random
import re
import zlib

from linkrank.llm import conversation_trie as T

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SCHEMA = "conv_id long, turn long, role string, text string"


def brute(rows):
    chats = {}
    for conv, turn, role, text in rows:
        chats.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    chats = {c: [t[2:] for t in sorted(turns)] for c, turns in chats.items()}
    nodes = {}
    for c in chats:
        h = zlib.crc32(str(c).encode()) % 4
        turns = chats.get(c - c % 20, [])[:h] + chats[c][h:]
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append((c, len(turns)))
    out = set()
    for key, members in nodes.items():
        below = [k for k in nodes if k[:len(key)] == key]
        children = [k for k in below if len(k) == len(key) + 1]
        leaves = [k for k in below if not any(len(o) == len(k) + 1 and o[:len(k)] == k for o in below)]
        saved = sum((len(nodes[k]) - 1) * len(re.findall(T.WORD, k[-1][1])) for k in below if k)
        ends = ",".join(str(c) for c, n in sorted(members) if n == len(key))
        out.add((min(members)[0], len(key), min(nodes[key[:-1]])[0] if key else None, len(members), len(children),
                 len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def built(spark, rows):
    turns = T.ordered_turns(spark.createDataFrame(rows, SCHEMA))
    return [tuple(r) for r in T.prefix_trie(*T.rejoined(turns)).select(*COLUMNS).collect()]


def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch):
    monkeypatch.setattr(T, "TURNS_AT_ONCE", 3)
    rng = random.Random(3)
    rows = []
    for conv in rng.sample(range(130), 80):
        for turn in range(rng.choice([1, 1, 2, 3, 5, 9])):
            rows.append((conv, turn, rng.choice(["user", "user", "assistant", None]), rng.choice(["hi there", "hi", "", None, "a b\tc"])))
    rows += [(7, None, "user", "first"), (7, 1, "user", "tie"), (7, 1, "user", "tie"), (200, 0, None, None)]
    got = built(spark, rows)
    assert len(got) == len(set(got))
    assert set(got) == brute(rows)


def test_one_long_and_one_very_common_conversation(spark):
    rows = [(c, t, "user", f"turn {t}") for c in range(0, 400, 20) for t in range(4)]
    rows += [(1000, t, "user", f"turn {t}") for t in range(150)]
    assert set(built(spark, rows)) == brute(rows)


def test_no_conversations(spark):
    assert built(spark, []) == []
