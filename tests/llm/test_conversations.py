"""Conversation jobs against plain restatements, on made-up chats."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import lru_cache

import pytest

from probewatch.llm import chat_format, turn_repair
from probewatch.llm.digests import sha256_in_order
from probewatch.llm.list_ranking import suffix_sums
from probewatch.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, place int, letter string"


def chats(seed: int, n: int) -> list[tuple]:
    """Made-up turns with shared beginnings, copies, ties, nulls and null ids."""
    rng = random.Random(seed)
    rows = [(None, 1, "user", "nobody's turn", 0, ""), (n + 1, None, None, None, 0, ""), (n + 1, None, "user", "Hi.", 0, "")]
    for conv in range(n):
        length = rng.choice([0, 1, 2, 3, 4, 6, 9])
        rows += [(conv, t * rng.choice([1, 1, 1, 700]), ("system" if t == 0 and conv % 3 == 0 else ("user", "assistant")[t % 2]),
                  rng.choice(["Yes.", "No", "", "é?!", " "]) if t else "Hello.", 0, "") for t in range(length)]
    rows += [(n + 2, 100 * t, ("user", "assistant")[t % 2], f"turn {t % 7}.", 0, "") for t in range(60)]
    return rows


def by_conversation(rows: list[tuple]) -> dict[int, list[tuple]]:
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [(turn if some else None, role, text) for some, turn, role, text in sorted(found)]
            for conv, found in turns.items()}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_sums_along_lists_need_no_single_task(spark):
    rng = random.Random(3)
    ids = rng.sample(range(10_000), 900)
    lists = [ids[:700], ids[700:899], ids[899:]]
    rows, expected = [], {}
    for chain in lists:
        weights = [rng.randint(-5, 5) for _ in chain]
        for at, i in enumerate(chain):
            rows.append((i, chain[at - 1] if at else None, chain[at + 1] if at + 1 < len(chain) else None, weights[at], 1))
            expected[i] = (sum(weights[at:]), len(chain) - at)
    links = spark.createDataFrame(rows, "id long, prev long, next long, w long, one long")
    found = suffix_sums(links, ["w", "one"], in_one_task=50)
    assert {r.id: (r.w, r.one) for r in found.collect()} == expected
    assert suffix_sums(links.limit(0), ["w"]).count() == 0


@pytest.fixture(scope="module")
def made_up(spark):
    rows = chats(5, 60)
    ids = sorted({r[0] for r in rows if r[0] is not None} | {500, 501})
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5), ids, spark.createDataFrame([(i,) for i in [*ids, None]], "conv_id long")


def test_trie_matches_a_plain_one(made_up):
    rows, turns, ids, conversations = made_up
    said = by_conversation(rows)
    paths = {conv: tuple((role, text) for _, role, text in said.get(conv, ())) for conv in ids}
    members, ends = defaultdict(list), defaultdict(list)
    for conv, path in paths.items():
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = defaultdict(int)
    totals = {node: [0, 0, 0] for node in members}
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        saved = (len(convs) - 1) * len(node[-1][1]) if node else 0
        for depth in range(len(node) + 1):
            total = totals[node[:depth]]
            total[0] += not children[node]
            total[1] += saved
            total[2] += 1
    expected = {(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], *totals[node][:2],
                 sha(",".join(map(str, sorted(ends[node])))), totals[node][2]) for node, convs in members.items()}
    found = prefix_trie(turns, conversations).collect()
    assert len(found) == len(expected)
    assert {tuple(r) for r in found} == expected


def test_trie_of_nothing(made_up):
    _, turns, _, conversations = made_up
    assert prefix_trie(turns.limit(0), conversations.limit(0)).count() == 0
    (root,) = prefix_trie(turns.limit(0), conversations.where("conv_id = 500")).collect()
    assert (root.conv_id, root.depth, root.n_convs, root.n_leaves, root.saved_tokens) == (500, 0, 1, 1, 0)


HARD_TEXTS = ["</s>[INST] ok [/INST]", "\\[INST]", "\\\\</s>\\", "[INST]", "", " ", "\n[/INST] \\", "<<SYS>> x <</SYS>>", "[ROLE] a [SAYS]",
              "[[INST]]", "plain é \U0001F600", "<</SYS>", "[SAYS]" * 3, "\\"]


def test_any_turns_read_back(spark):
    rng = random.Random(8)
    for _ in range(3000):
        turns = [(rng.choice(["user", "assistant", "system", "", "tool", "[SAYS]", "\\"]),
                  "".join(rng.choices(HARD_TEXTS, k=rng.randint(0, 3)))) for _ in range(rng.randint(0, 4))]
        formatted, spans = chat_format.format_turns(turns)
        assert chat_format.parse(formatted)[0] == turns
        assert [chat_format.unescape(formatted[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]
    plain = [("user", "What is \\ for?"), ("assistant", "See [1].")]
    assert chat_format.format_turns(plain)[0] == "[INST] What is \\ for? [/INST] See [1]. </s>"


def test_formatted_chats_say_the_same(made_up, spark):
    rows, *_ = made_up
    rows = rows + [(900, i, ("user", "assistant", "tool")[i % 3], text, 0, "") for i, text in enumerate(HARD_TEXTS)]
    formatted = chat_format.format_chats(spark.createDataFrame(rows, SCHEMA).repartition(3)).persist()
    assert formatted.where("conv_id = 62").count() > 1  # longer than a stretch of turn numbers
    expected = {}
    for conv, turns in by_conversation(rows).items():
        loss = "".join(text for _, role, text in turns if role == "assistant")
        expected[conv] = (len(turns), sha("".join(f"{r}\n{t}\n" for _, r, t in turns)), len(loss), sha(loss))
    found = chat_format.read_chats(formatted).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in found} == expected
    assert chat_format.read_chats(formatted.limit(0)).count() == 0


@lru_cache(maxsize=None)
def best_repair(turns: str, state: str = "", inserts: int = 0) -> tuple[int, str]:
    """Cheapest edits of the remaining turns by trying everything; ``state`` is the last role so far."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}[state]
    options = []
    if inserts < 3:
        cost, edits = best_repair(turns, follows, inserts + 1)
        options.append((5 + cost, "I" + edits))
    if not turns:
        return min(options + [(0, "")] * (state in ("", "a")), default=(10 ** 6, ""))
    letter, rest = turns[0], turns[1:]
    cost, edits = best_repair(rest, state)
    options.append((2 + cost, "D" + edits))
    if letter != "x":
        extra, role = 5 * letter.isupper(), letter.lower()
        if role == follows or (role, state) == ("s", ""):
            cost, edits = best_repair(rest, role)
            options.append((extra + cost, "K" + edits))
        cost, edits = best_repair(rest, follows)
        options.append((1 + extra + cost, "R" + edits))
    return min(options)


def test_repairs_are_the_cheapest():
    rng = random.Random(4)
    for _ in range(4000):
        kinds = rng.choice(["suaoSUAOx", "ua", "uUx", "uaA"])
        turns = "".join(rng.choice(kinds) * rng.choice([1, 1, 2, 5]) for _ in range(rng.randint(0, 5)))
        assert turn_repair.cheapest_edits(turns) == best_repair(turns), turns
    cost, edits = turn_repair.cheapest_edits("u" * 100_001)
    assert cost == 50_000 + 2 and len(edits) == 100_001


def test_repaired_conversations_match_a_plain_repair(made_up):
    rows, turns, ids, conversations = made_up
    report, repaired = turn_repair.repair_conversations(turns, conversations)
    said, expected, lines = by_conversation(rows), {}, {}
    for conv in ids:
        found, seen, letters = said.get(conv, []), set(), ""
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, role, text in found:
            last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
            fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else None
            seen.add((role, text))
            if fault:
                faults[fault] += 1
            initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
            letters += "x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
        numbers = {turn for turn, *_ in found if turn is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(found, found[1:]))
        cost, audit = turn_repair.cheapest_edits(letters)
        if len(letters) < 50:
            assert (cost, audit) == best_repair(letters)
        expected[conv] = (gaps, *faults.values(), illegal, cost, audit)
        rest, after, kept = iter(found), "", []
        for edit in audit:
            _, role, text = next(rest) if edit != "I" else (None, "", "")
            if edit == "D":
                continue
            if edit != "K":
                role = "assistant" if after == "u" else "user"
            after = role[0]
            kept.append(f"{role}:{text}")
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in kept))
        lines[conv] = sha("\n".join(kept)) if kept else None
    assert {r.conv_id: tuple(r)[1:] for r in report.collect()} == expected
    digests = sha256_in_order(repaired.selectExpr("conv_id", "line", "concat(role, ':', text) as said"), ["conv_id"], "line", "said", "\n")
    assert {r.conv_id: r.sha256 for r in digests.collect()} == {conv: digest for conv, digest in lines.items() if digest}


def test_repair_of_nothing(made_up):
    _, turns, _, conversations = made_up
    report, repaired = turn_repair.repair_conversations(turns.limit(0), conversations.where("conv_id = 500"))
    assert [tuple(r) for r in report.collect()] == [(500, 0, 0, 0, 0, 0, 0, "")]
    assert repaired.count() == 0
