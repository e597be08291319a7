"""Tests for first-fit allocation on hand-computed cases, and for matching invariants and plans."""

import re
from collections import Counter
from decimal import Decimal

import pytest

from muster import ListStore, Pin, Pull, PullSpec, Rules
from muster.jobs import allocation
from muster.jobs.campaign import Campaign
from muster.operators.matching import match_by_radius
from muster.reports.allocation import rate_sweep
from tests.odd_tables import write_edge_case_tables
from tests.support import NOW, rows, make_shift, make_sources, make_allocation_tables

A, B = 1, 2
OVERFLOW = {1: {A: 1, B: 9}, 2: {A: 2, B: 3}, 3: {B: 1}}


@pytest.fixture
def pull(spark, tmp_path):
    """Return a Pull factory that defaults to one text per open slot."""

    def build(tables, rules=Rules(rate=1), **settings):
        spec = PullSpec("list", NOW, rules=rules, exclude_active=False, **settings)
        return Pull(
            make_sources(spark, **tables), ListStore(spark, str(tmp_path)), spec
        )

    return build


def collect_assignments(pull):
    return {int(row.external_id[3:]): row.event_id for row in pull.assignment.collect()}


def test_quota_resets_at_each_rank(pull):
    overflow = pull(make_allocation_tables(OVERFLOW, {A: 1, B: 1}))
    assert collect_assignments(overflow) == {1: A, 2: B, 3: B}
    counts = rows(
        overflow.coverage, "event_id", "closest_event", "all_users", "assigned_users"
    )
    assert counts == [(A, 2, 2, 1), (B, 1, 3, 2)]


def test_person_assigned_to_nearer_shift_still_consumes_farther_quota(pull):
    assert collect_assignments(
        pull(make_allocation_tables({1: {A: 1, B: 3}, 2: {A: 2, B: 4}}, {A: 1, B: 1}))
    ) == {1: A}


def test_strict_allocation_reassigns_unused_slot(pull):
    tables = make_allocation_tables({1: {A: 1, B: 3}, 2: {A: 2, B: 4}}, {A: 1, B: 1})
    assert collect_assignments(pull(tables, allocation="strict")) == {1: A, 2: B}


def test_max_fill_uses_farther_shift_to_assign_more_people(pull):
    tables = make_allocation_tables({1: {A: 1, B: 3}, 2: {A: 2}}, {A: 1, B: 1})
    invited = pull(tables, allocation="max_fill").rows
    assert rows(invited, "external_id", "ak_event_id") == [("ak_1", "2"), ("ak_2", "1")]


@pytest.mark.parametrize("depth, expected", [(5, {}), (6, {1: 6})])
def test_full_shifts_count_toward_depth_limit(pull, depth, expected):
    tables = make_allocation_tables(
        {1: {n: n for n in range(1, 7)}}, {1: 0, 2: 0, 3: None, 4: 0, 5: 0, 6: 1}
    )
    assert collect_assignments(pull(tables, Rules(depth=depth))) == expected


def test_quota_boundary_is_inclusive(pull):
    tables = make_allocation_tables(
        {person: {A: person / 10} for person in range(1, 102)}, {A: 7}
    )
    assert set(collect_assignments(pull(tables, Rules(rate=0.07)))) == set(
        range(1, 101)
    )


def test_radius_boundary_is_inclusive(pull):
    assert collect_assignments(
        pull(make_allocation_tables({1: {A: 20}, 2: {A: 20.1}}, {A: 5}))
    ) == {1: A}


@pytest.mark.parametrize(
    "pin, expected",
    [
        (Pin(B), {1: B, 2: B, 3: B}),
        (Pin(), {1: B, 2: B, 3: B}),
        (Pin(A, limit=2), {1: A, 2: A, 3: B}),
        (Pin(B, nearest_only=True), {3: B}),
        (Pin(99), {1: A, 2: B, 3: B}),
    ],
)
def test_assigns_nearest_people_to_pinned_shift(pull, pin, expected):
    pinned = pull(make_allocation_tables(OVERFLOW, {A: 1, B: 1}), pin=pin)
    assert collect_assignments(pinned) == expected
    assigned = Counter(dict(rows(pinned.coverage, "event_id", "assigned_users")))
    assert +assigned == Counter(expected.values())


def test_nearest_only_pin_skips_shift_without_rank_one_candidates(pull):
    miles = {1: {A: 1, 3: 5}, 2: {A: 2, B: 1, 3: 5}, 3: {3: 5, 4: 1}}
    tables = make_allocation_tables(miles, {A: 0, B: 1, 3: 9, 4: 1})
    assert collect_assignments(pull(tables, pin=Pin(nearest_only=True))) == {1: A, 3: 4}


def test_seed_controls_random_assignment_across_event_shifts(pull):
    tables = make_allocation_tables({person: {A: 1} for person in range(200)}, {A: 500})
    tables["shifts"].append(make_shift(B, zip="site1"))
    tables["shift_links"].append((B, 101))
    first, second = (
        collect_assignments(pull(tables, Rules(seed=seed))) for seed in (1, 2)
    )
    assert len(first) == 200 and first != second
    assert 70 < Counter(first.values())[A] < 130


@pytest.mark.parametrize(
    "seed, rules", [(2, Rules(depth=2)), (3, Rules(depth=1, same_state=True))]
)
def test_pruning_preserves_candidates_within_depth(spark, tmp_path, seed, rules):
    campaign = Campaign(spark, write_edge_case_tables(tmp_path, seed))
    expected = campaign.candidates(rules=rules).filter(
        f"proximity_rank <= {rules.depth}"
    )
    assert rows(campaign.candidates(nearest_only=True, rules=rules)) == rows(expected)


def test_single_address_matches_are_not_shuffled(strained, odd_dir, capsys):
    campaign = Campaign(strained, odd_dir)
    matching = match_by_radius(
        campaign.audience, campaign.shifts, campaign.sources.zip_pairs
    )
    matching.candidates.explain()
    plan = capsys.readouterr().out
    above_first_join = re.split("SortMergeJoin|ShuffledHashJoin", plan)[0]
    assert (
        above_first_join.count("row_number") >= 2 and "Exchange" not in above_first_join
    )
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_student_matches_are_shuffled_once_without_name_columns(
    strained, odd_dir, capsys
):
    allocation.student_candidates(strained, odd_dir).explain()
    plan = capsys.readouterr().out
    assert re.split("SortMergeJoin|ShuffledHashJoin", plan)[0].count("Exchange") == 1
    assert "first_name" not in plan


def test_nearest_people_are_limited_before_shuffle(spark, odd_dir, capsys):
    allocation.nearest_people_per_shift(spark, odd_dir).explain()
    assert "WindowGroupLimit" in capsys.readouterr().out.split("Exchange")[1]


def test_nearest_matches_are_ranked_without_shuffle_window_or_sort(
    strained, odd_dir, capsys
):
    campaign = Campaign(strained, odd_dir)
    nearest = campaign.matching(nearest_only=True).candidates
    nearest.explain()
    above_first_join = re.split(
        "SortMergeJoin|ShuffledHashJoin", capsys.readouterr().out
    )[0]
    assert not re.search("Exchange|Window|Sort ", above_first_join)
    assert rows(nearest) == rows(campaign.candidates().filter("proximity_rank <= 5"))


def test_rate_sweep_does_not_aggregate_by_person_and_rate(pull, capsys):
    candidates = pull(
        make_allocation_tables(OVERFLOW, {A: 1, B: 1})
    ).matching.candidates
    sweep_df = rate_sweep(candidates, [Decimal(1), Decimal("0.5")], 2)
    sweep_df.explain()
    assert not re.search(r"Aggregate\(keys?=\[external_id", capsys.readouterr().out)
    assert rows(sweep_df) == [
        (Decimal("0.5"), 1, 3, 2, 4 / 3),
        (Decimal("0.5"), 2, 0, 0, None),
        (1, 1, 2, 2, 1.0),
        (1, 2, 1, 1, 3.0),
    ]
