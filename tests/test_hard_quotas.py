"""Tests for hard-quota allocation against sequential reference implementations."""

import random
from collections import Counter, defaultdict, deque

from muster.jobs import allocation
from muster.jobs.sql.allocation import CANDIDATES, QUOTAS
from muster.operators import max_fill
from muster.operators.max_fill import find_max_assignment
from muster.operators.strict_quota import fill_nearest_first
from muster.storage.scratch import materialize, get_observed_metrics
from tests.support import make_df, rows, sql_rows

PAIRS_SCHEMA = "external_id string, event_id bigint, distance double"
COLUMNS = ("external_id", "event_id", "distance")


def reference_nearest_first(pairs, capacities):
    remaining, assignments = Counter(capacities), {}
    for person, shift, distance, *weight in sorted(pairs, key=lambda pair: pair[2::-1]):
        if person not in assignments and remaining[shift] > 0:
            assignments[person] = (person, shift, distance)
            remaining[shift] -= weight[0] if weight else 1
    return sorted(assignments.values())


def assert_maximum_matching(assignments, pairs, quotas):
    """Assert that the matching respects quotas and has no augmenting path (Berge's theorem)."""
    shift_by_person = {person: shift for person, shift, _ in assignments}
    loads = Counter(shift_by_person.values())
    assert set(assignments) <= set(pairs) and len(shift_by_person) == len(assignments)
    assert all(load <= quotas[shift] for shift, load in loads.items())

    adjacency = defaultdict(set)
    for person, shift, _ in pairs:
        adjacency[shift_by_person.get(person)].add(shift)
    visited = set(adjacency[None])
    queue = deque(adjacency[None])
    while queue:
        shift = queue.popleft()
        assert loads[shift] >= quotas[shift]
        queue.extend(adjacency[shift] - visited)
        visited |= adjacency[shift]


def make_contended_allocation(seed):
    """Generate pairs and quotas with tight capacity, many ties, a hot shift and zero quotas."""
    rng = random.Random(seed)
    pairs = [
        (f"p{person}", shift, float(rng.randrange(4)))
        for person in range(240)
        for shift in {
            rng.choice([0, *((person + offset) % 24 for offset in range(3))])
            for _ in "abc"
        }
    ]
    return pairs, {shift: rng.choice([0, 3, 10, 25]) for shift in range(24)}


def tables(spark, pairs, limits, limit_col):
    schema = PAIRS_SCHEMA + ", weight int" * (len(pairs[0]) - 3)
    limit_schema = f"event_id bigint, {limit_col} bigint"
    return make_df(spark, schema, pairs), make_df(spark, limit_schema, limits.items())


def test_nearest_first_matches_sequential_reference(either):
    pairs, capacities = make_contended_allocation(1)
    assignments_df = fill_nearest_first(*tables(either, pairs, capacities, "room"))
    assert rows(assignments_df, *COLUMNS) == reference_nearest_first(pairs, capacities)


def test_weighted_nearest_first_matches_sequential_reference(spark):
    pairs, capacities = make_contended_allocation(2)
    weighted_pairs = [(*pair, 1 + i * 7 % 6) for i, pair in enumerate(pairs)]
    assignments_df = fill_nearest_first(
        *tables(spark, weighted_pairs, capacities, "room")
    )
    assert rows(assignments_df, *COLUMNS) == reference_nearest_first(
        weighted_pairs, capacities
    )


def test_nearest_first_handles_cascading_reassignments(spark):
    pairs = [("first", 0, 0.0)]
    pairs += [
        (f"p{n}", n + offset, 1.0 + 2 * n + offset)
        for n in range(12)
        for offset in (0, 1)
    ]
    capacities = dict.fromkeys(range(13), 1)
    assignments = rows(
        fill_nearest_first(*tables(spark, pairs, capacities, "room")), *COLUMNS
    )
    assert (
        assignments == reference_nearest_first(pairs, capacities)
        and len(assignments) == 13
    )


def test_max_fill_finds_maximum_matching(either):
    pairs, quotas = make_contended_allocation(4)
    assignments = rows(find_max_assignment(*tables(either, pairs, quotas, "quota")))
    assert_maximum_matching(assignments, pairs, quotas)
    assert len(assignments) > len(reference_nearest_first(pairs, quotas))


def test_max_fill_follows_long_augmenting_path(spark):
    pairs = [("last", 0, 9.0)] + [
        (f"p{n}", n + offset, offset) for n in range(8) for offset in (0, 1)
    ]
    quotas = dict.fromkeys(range(9), 1)
    assignments = rows(find_max_assignment(*tables(spark, pairs, quotas, "quota")))
    assert assignments == [("last", 0, 9.0)] + [(f"p{n}", n + 1, 1.0) for n in range(8)]


def test_max_fill_iterations_skip_uncontended_and_single_candidate_people(
    spark, monkeypatch
):
    pairs = [("last", 0, 9.0)] + [
        (f"p{n}", n + offset, offset) for n in range(3) for offset in (0, 1)
    ]
    pairs += [
        (f"easy{n}", n + offset, offset) for n in range(100, 300) for offset in (0, 1)
    ]
    pairs += [(f"bound{n}", n, 1.0) for n in range(400, 600)]
    quotas = dict.fromkeys(range(600), 1) | dict.fromkeys(range(100, 301), 2)
    row_counts = defaultdict(list)

    def materialize_spy(df, label):
        materialized_df = materialize(df, label)
        row_counts[label].append(get_observed_metrics(materialized_df)["rows"])
        return materialized_df

    monkeypatch.setattr(max_fill, "materialize", materialize_spy)
    assert_maximum_matching(
        rows(find_max_assignment(*tables(spark, pairs, quotas, "quota"))), pairs, quotas
    )
    assert row_counts["parties"] == [404] and max(row_counts["pushed"]) == 3


def test_max_fill_reassigns_initially_uncontended_people_when_their_shift_fills(spark):
    pairs = [("bound", 0, 0.0), ("resting", 1, 0.0), ("resting", 2, 1.0)]
    pairs += [(person, shift, float(shift)) for person in "ab" for shift in (0, 1)]
    assignments = rows(
        find_max_assignment(*tables(spark, pairs, {0: 1, 1: 2, 2: 1}, "quota"))
    )
    assert assignments == [
        ("a", 1, 1.0),
        ("b", 1, 1.0),
        ("bound", 0, 0.0),
        ("resting", 2, 1.0),
    ]


def test_strict_quota_and_max_fill_jobs_on_sample_data(spark, sample_dir):
    pairs = sql_rows(
        sample_dir,
        f"""SELECT external_id, event_id, min(distance) FROM ({CANDIDATES})
        WHERE proximity_rank <= 5 GROUP BY ALL""",
    )
    quotas = dict(sql_rows(sample_dir, f"SELECT event_id, quota FROM ({QUOTAS})"))
    strict_assignments = rows(allocation.strict_quota_assignment(spark, sample_dir))
    assert strict_assignments == reference_nearest_first(pairs, quotas)
    assert_maximum_matching(
        rows(allocation.max_fill_assignment(spark, sample_dir)), pairs, quotas
    )
