"""Test conversation repair against an exhaustive search of edits. All chat turns are synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product

import pytest

from muster import InvalidSetting
from muster.llm.conversations import repair_conversations
from muster.llm.edit_paths import EditCosts
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FAULTS = ("blank", "duplicate", "truncated")
CHEAP_INSERTS = EditCosts(rerole=2, delete=2, insert=1, truncated=1)


@pytest.fixture(scope="module")
def scattered(spark):
    """Create a session without AQE partition coalescing, so small shuffles act like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def random_conversations(count, longest=9, seed=1):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "uncle",
        "User",
        "",
        None,
    ]
    texts = [
        None,
        "",
        " \t\n",
        "Hi.",
        "Hi.",
        "and so",
        "Why?\r\n ",
        "é!",
        "\u00a0",
        "Done.\u00a0",
    ]

    def make_turn(position):
        turn_number = rng.choice([position] * 6 + [position + 3, 0, None])
        return (
            turn_number,
            rng.choice(roles),
            rng.choice([*texts, *[f"Line {position}."] * 15]),
        )

    return {
        conv_id: [make_turn(position) for position in range(rng.randint(1, longest))]
        for conv_id in range(count)
    }


def label_faults(turns):
    """Sort the turns and label each with its fault, if any."""
    normalized = [(turn, role or "", text or "") for turn, role, text in turns]
    seen, labelled = set(), []
    for turn, role, text in sorted(
        normalized, key=lambda row: (row[0] is not None, row)
    ):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        checks = dict(
            zip(FAULTS, (not last_char, (role, text) in seen, last_char not in ".!?"))
        )
        labelled.append(
            (turn, role, text, next((name for name in checks if checks[name]), None))
        )
        seen.add((role, text))
    return labelled


def apply_audit(audit, turns, costs):
    """Return the cost and turns after applying ``audit``. I and R use the next expected role."""
    remaining_turns, cost, result = iter(turns), 0, []
    for edit in audit:
        expected_role = (
            "assistant" if result and result[-1][1].startswith("u") else "user"
        )
        turn, role, text, fault = (
            (None, expected_role, "", None) if edit == "I" else next(remaining_turns)
        )
        cost += {"K": 0, "R": costs.rerole, "D": costs.delete, "I": costs.insert}[edit]
        if edit != "D":
            cost += {None: 0, "truncated": costs.truncated}.get(fault, float("inf"))
            result.append((turn, role if edit == "K" else expected_role, text, edit))
    return cost, result


def role_initials(turns):
    return "".join(role[:1] or "?" for _, role, *_ in turns)


def cheapest_valid_audit(audits, turns, costs):
    candidates = ((audit, *apply_audit(audit, turns, costs)) for audit in audits)
    return min(
        (cost, audit)
        for audit, cost, repaired in candidates
        if re.fullmatch("(s?(ua)+)?", role_initials(repaired))
    )


def search(turns, costs):
    """Find the minimum-cost audit by dynamic programming, keeping the best prefix per last role."""
    audits = [""]
    for _ in turns:
        best = {}
        for audit in map("".join, product(audits, ["", "I", "II"], "DKR")):
            cost, repaired = apply_audit(audit, turns, costs)
            if re.fullmatch("s?(ua)*u?", roles := role_initials(repaired)):
                best[roles[-1:]] = min(
                    best.get(roles[-1:], (cost, audit)), (cost, audit)
                )
        audits = [audit for _, audit in best.values()]
    return cheapest_valid_audit(
        map("".join, product(audits, ["", "I", "II"])), turns, costs
    )


def reference_repair(raw_turns, costs=EditCosts()):
    """Return the expected report row, including the digest, and the repaired turns."""
    turns = label_faults(raw_turns)
    turn_numbers = {turn for turn, *_ in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = [sum(row[3] == name for row in turns) for name in FAULTS]
    invalid_transitions = sum(
        a + b not in ("su", "ua", "au") for a, b in pairwise(role_initials(turns))
    )
    cost, audit = search(turns, costs)
    repaired = apply_audit(audit, turns, costs)[1]
    digest = hashlib.sha256(
        "\n".join(f"{role}:{text}" for _, role, text, _ in repaired).encode()
    )
    return (
        gaps,
        *fault_counts,
        invalid_transitions,
        cost,
        audit,
        digest.hexdigest(),
    ), repaired


def table(spark, conversations):
    records = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    return make_df(spark, SCHEMA, random.Random(0).sample(records, len(records)))


def assert_matches_reference(spark, conversations, costs=EditCosts(), **settings):
    repair = repair_conversations(table(spark, conversations), costs, **settings)
    expected = {
        conv_id: reference_repair(turns, costs)
        for conv_id, turns in sorted(conversations.items())
    }
    actual = rows(repair.report().join(repair.digests(), "conv_id"))
    assert actual == [(conv_id, *report) for conv_id, (report, _) in expected.items()]
    expected_turns = [
        (conv_id, *row)
        for conv_id, (_, turns) in expected.items()
        for row in enumerate(turns)
    ]
    assert rows(repair.turns()) == [
        (conv_id, position, *turn) for conv_id, position, turn in expected_turns
    ]


@pytest.mark.parametrize("costs", [EditCosts(), CHEAP_INSERTS, EditCosts(0, 0, 1, 0)])
def test_audits_minimize_cost_and_break_ties_lexicographically(spark, costs):
    conversations = random_conversations(60, longest=4)
    report = repair_conversations(table(spark, conversations), costs).report()
    for conv_id, *actual in rows(report, "conv_id", "cost", "audit"):
        turns = label_faults(conversations[conv_id])
        inserts = ["", "I", "II"]
        audits = map("".join, product(*[inserts, "DKR"] * len(turns), inserts))
        assert tuple(actual) == cheapest_valid_audit(audits, turns, costs)


@pytest.mark.parametrize("costs", [EditCosts(), CHEAP_INSERTS])
@pytest.mark.parametrize("part_turns", [1, 4, 2048])
def test_repair_is_independent_of_chunk_size(scattered, costs, part_turns):
    assert_matches_reference(
        scattered, random_conversations(150, longest=14), costs, part_turns=part_turns
    )


def test_skewed_conversation_is_repaired_in_chunks(strained):
    conversations = random_conversations(40)
    skewed_turns = [
        turn
        for turns in random_conversations(20, 30, seed=2).values()
        for turn in turns
    ]
    conversations[-5] = [
        *((i, *turn[1:]) for i, turn in enumerate(skewed_turns)),
        *[skewed_turns[0]] * 200,
    ]
    assert_matches_reference(strained, conversations, part_turns=25)


def test_repair_matches_hand_computed_example(spark):
    long_text = "So " * 300_000 + "it goes."
    turns = [
        (0, "system", "Be brief."),
        *[(1, "user", "Hi!")] * 2,
        (4, "user", long_text),
        (5, "user", "And wh"),
        (None, None, None),
    ]
    turns_df = with_conflicting_columns(
        table(spark, {7: turns, None: turns}), "key", "part", "position", "n_parts"
    )
    repair = repair_conversations(turns_df)
    assert rows(repair.report()) == [(7, 2, 1, 1, 1, 4, 7, "DKKDRD")]
    assert rows(repair.turns(), "position", "role", "text")[1:] == [
        (1, "user", "Hi!"),
        (2, "assistant", long_text),
    ]


def test_empty_input_returns_no_rows_and_zero_insert_cost_raises(spark):
    repair = repair_conversations(table(spark, {}))
    assert rows(repair.report()) == rows(repair.turns()) == rows(repair.digests()) == []
    with pytest.raises(InvalidSetting):
        EditCosts(insert=0)
