"""Tests for phone overlap reports across many lists in a long campaign. Phones are synthetic."""

import random
from datetime import date, timedelta

import pytest

from muster import InvalidSetting, Sources
from muster.jobs.sql.lists import EXCLUSION_BREACHES, LIST_OVERLAP
from muster.reports.overlaps import exclusion_breaches, list_overlap
from tests.support import NOW, assert_matches_sql, write_tables


@pytest.fixture(scope="module")
def long_campaign(tmp_path_factory):
    """Write 80 lists spanning six months.

    Every list contains a placeholder phone, and one list holds about a third of the rows.
    """
    rng = random.Random(4)
    names = [f"list{n}" for n in range(80)]
    ledger = [(1, names[0], "NATL", NOW - timedelta(days=200), date(9999, 12, 31))]
    for name in names[1:70]:
        pulled_at = NOW - timedelta(days=rng.randrange(0, 180, 4))
        for state in rng.sample(["BR", "CL", "DU", "NATL", None], 2):
            event_date = pulled_at.date() + timedelta(days=rng.randrange(-20, 50))
            ledger.append(
                (1, name, state, pulled_at, rng.choice([event_date] * 9 + [None]))
            )
    cells = [(name, "9999999999") for name in names * 3] + [
        (name, f"+1{1005550000 + rng.randrange(300)}")
        for name in rng.choices(names + names[1:2] * 40, k=1500)
    ]
    list_rows = [{"table_name": name, "cell": cell} for name, cell in cells]
    return write_tables(
        tmp_path_factory.mktemp("campaign"), past_lists=list_rows, ledger=ledger
    )


def test_list_overlap_is_independent_of_block_size(strained, long_campaign):
    lists_df = Sources.from_folder(strained, long_campaign).past_lists
    assert_matches_sql(
        list_overlap(lists_df, block_lists=7), long_campaign, LIST_OVERLAP
    )
    with pytest.raises(InvalidSetting):
        list_overlap(lists_df, block_lists=0)


def test_detects_exclusion_breaches_across_blocks_and_periods(strained, long_campaign):
    sources = Sources.from_folder(strained, long_campaign)
    breaches_df = exclusion_breaches(sources.past_lists, sources.ledger, block_lists=7)
    assert_matches_sql(breaches_df, long_campaign, EXCLUSION_BREACHES)
