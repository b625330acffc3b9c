"""Repair and prefix trie of conversations on small rows. All chat turns here are made up for the tests."""

import random
from itertools import product

import pytest

from ampere.llm.conversation_repair import cheapest_edits, repaired
from ampere.llm.conversation_trie import prefix_trie
from ampere.llm.conversations import gathered, said

TURN = "struct<turn:long,role:string,text:string>"


def least_edits(turns):
    """Cheapest audit by trying every edit after every turn."""
    follow, best = {"": "su", "s": "u", "u": "a", "a": "u"}, {"": (0, "")}
    for k in range(len(turns) // 2 + 1):
        for _ in range(3):
            for state, (cost, audit) in list(best.items()):
                to, new = follow[state][-1], (cost + 2, audit + "I")
                best[to] = min(best.get(to, new), new)
        if 2 * k == len(turns):
            return min(best[s] for s in ("", "a") if s in best)
        (role, fault), after = turns[2 * k : 2 * k + 2], {}
        for state, (cost, audit) in best.items():
            ways = [(state, (cost + 3, audit + "D"))]
            if fault in "-t":
                ways += [(to, (cost + (fault == "t") + 2 * (to != role), audit + ("K" if to == role else "R")))
                         for to in follow[state] if to == role or to != "s"]
            for to, new in ways:
                after[to] = min(after.get(to, new), new)
        best = after


def test_cheapest_edits_equal_brute_force():
    kinds = ["".join(p) for p in product("sua ", "-btd")]
    short = ["".join(p) for n in range(4) for p in product(kinds, repeat=n)]
    rng = random.Random(1)
    longer = ["".join(rng.choice(kinds[: rng.choice([4, 16])]) for _ in range(rng.randint(4, 40))) for _ in range(2_000)]
    wrong = [t for t in short + longer if cheapest_edits(t) != least_edits(t)]
    assert not wrong


def test_long_conversations_stay_fast():
    turns = "u-a-" * 20_000 + "u-u-at" * 2_000
    cost, audit = cheapest_edits(turns)
    assert (cost, audit.count("K")) == (2_000 * 3, 40_000 + 3 * 2_000)


def conversations(spark, rows):
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, turns int, node string")
    return gathered(frame.withColumn("said", said("turn", "role", "text")), "conv_id", "said")


def test_repair_of_odd_rows(spark):
    rows = [(1, 0, "user", "Hi."), (1, 3, "user", "Hi."), (1, 4, "assistant", "No end"), (2, None, None, "x."), (2, 1, "user", None),
            (None, 0, "system", "Be kind."), (None, 1, "user", "Go!"), (None, 2, "assistant", "Gone.")]
    found = {r["conv_id"]: r for r in repaired(conversations(spark, [(*r, 0, "") for r in rows])).collect()}
    one = found[1]
    assert one["gaps"] == 2 and (one["blank"], one["duplicate"], one["truncated"], one["illegal"]) == (0, 1, 1, 1)
    assert (one["cost"], one["audit"]) == (4, "KDK") and [tuple(t) for t in one["repaired"]] == [("user", "Hi."), ("assistant", "No end")]
    assert (found[2]["blank"], found[2]["cost"], found[2]["audit"], found[2]["repaired"]) == (1, 6, "DD", [])
    assert found[None]["audit"] == "KKK" and found[None]["cost"] == 0


def test_conversations_without_turns(spark):
    none = spark.createDataFrame([(7, [])], f"conv_id long, turns array<{TURN}>")
    row = repaired(none).first()
    assert tuple(row) == (7, 0, 0, 0, 0, 0, 0, "", [])
    assert [tuple(r) for r in prefix_trie(none).collect()] == [(7, 0, None, 1, 0, 1, 0, [7])]
    assert repaired(none.where("conv_id < 0")).count() == 0 and prefix_trie(none.where("conv_id < 0")).count() == 0


def test_prefix_trie_of_odd_rows(spark):
    rows = [(1, 0, "user", "héé"), (1, 1, "assistant", "b"), (20_000, 0, "user", "héé"), (3, 0, "user", "héé"), (3, 1, "assistant", "c"),
            (4, None, None, None), (5, 0, "", ""), (None, 0, "user", "héé"), (6, 0, "userh", "éé")]
    found = prefix_trie(conversations(spark, [(*r, 0, "") for r in rows])).collect()
    assert sorted((tuple(r) for r in found), key=lambda r: (r[1], r[0])) == [
        (1, 0, None, 6, 3, 4, 10, []),
        (1, 1, 1, 3, 2, 2, 10, [20_000]), (4, 1, 1, 2, 0, 1, 0, [4, 5]), (6, 1, 1, 1, 0, 1, 0, [6]),
        (1, 2, 1, 1, 0, 1, 0, [1]), (3, 2, 1, 1, 0, 1, 0, [3])]


@pytest.mark.parametrize("size", [1, 9_000])
def test_many_equal_conversations_are_one_node(spark, size):
    rows = spark.range(size).selectExpr("id as conv_id", f"array(cast(named_struct('turn', 0, 'role', 'user', 'text', 'ab') as {TURN})) as turns")
    found = prefix_trie(rows).orderBy("depth").collect()
    assert [r["n_convs"] for r in found] == [size, size] and found[1]["ends"] == list(range(size))
    assert found[0]["saved_tokens"] == found[1]["saved_tokens"] == 2 * (size - 1)


def test_a_long_conversation_is_one_run_of_nodes(spark):
    turns = "transform(sequence(0, {}), k -> struct(cast(k as long) as turn, 'user' as role, cast(k as string) as text))"
    rows = spark.sql(f"select 1L as conv_id, {turns.format(399)} as turns union all select 2L, {turns.format(9)}")
    found = {r["depth"]: r for r in prefix_trie(rows).collect()}
    assert len(found) == 401 and [found[d]["ends"] for d in (9, 10, 11, 400)] == [[], [2], [], [1]]
    assert [found[d]["saved_tokens"] for d in (0, 1, 2, 10, 11)] == [10, 10, 9, 1, 0]
    assert all(r["n_children"] == (r["depth"] < 400) and r["n_leaves"] == 1 and r["n_convs"] == 1 + (r["depth"] < 11) for r in found.values())
