"""Tests for approximate and heuristic jobs against exact and brute-force reference results."""

from collections import defaultdict

import pytest

from muster.jobs import allocation, geography, lists, people
from muster.jobs.sql.allocation import FIRST_FIT_ASSIGNMENT
from muster.jobs.sql.common import PHONE_KEY
from muster.jobs.sql.geography import EVENT_DESERTS
from muster.jobs.sql.people import SUPPORTER_AUDIENCE
from muster.jobs.sql.shifts import ELIGIBLE_SHIFTS, REQUESTED_SHIFTS
from tests.support import rows, sql_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_job_reach(spark, folder):
    exact = sql_rows(
        folder,
        f"""SELECT job_id, miles, count(DISTINCT event_id),
            count(DISTINCT external_id) FILTER (distance <= miles)
        FROM ({REQUESTED_SHIFTS})
        LEFT JOIN zip_pairs ON zip_1 = event_zip
        LEFT JOIN ({SUPPORTER_AUDIENCE}) ON zip = zip_2, unnest([10, 20, 30, 40]) radii(miles)
        GROUP BY ALL ORDER BY ALL""",
    )
    expected = [(*key, approx_count(count)) for *key, count in exact]
    assert rows(geography.approx_job_reach(spark, folder)) == expected


def test_weekly_reach(spark, folder):
    exact = sql_rows(
        folder,
        f"""WITH texts AS (
            SELECT state, date_trunc('week', texted_at)::DATE AS monday, {PHONE_KEY} AS phone
            FROM past_lists JOIN shifts ON id = ak_event_id
            WHERE state IS NOT NULL AND texted_at IS NOT NULL AND phone IS NOT NULL)
        SELECT state, monday, count(*), count(DISTINCT phone),
            (SELECT count(DISTINCT phone) FROM texts WHERE state = t.state AND monday <= t.monday)
        FROM texts t GROUP BY state, monday ORDER BY 1, 2""",
    )
    expected = [
        (*key, approx_count(week), approx_count(to_date))
        for *key, week, to_date in exact
    ]
    assert rows(lists.approx_weekly_reach(spark, folder)) == expected


def test_travel_quantiles(spark, folder):
    exact = sql_rows(
        folder,
        f"""SELECT event_state, category_name, list(distance) FROM ({FIRST_FIT_ASSIGNMENT})
        JOIN ({ELIGIBLE_SHIFTS}) USING (event_id, mobilize_id) GROUP BY ALL""",
    )
    groups = {(state, category): miles for state, category, miles in exact}
    for row in allocation.approx_travel_quantiles(spark, folder).collect():
        miles = groups.pop((row.event_state, row.category_name))
        assert (row.people, row.max_miles) == (len(miles), max(miles))
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert estimate in miles
            assert sum(value < estimate for value in miles) <= (quantile + 0.01) * len(
                miles
            )
            assert sum(value <= estimate for value in miles) >= (quantile - 0.01) * len(
                miles
            )
    assert not groups


def test_placeholder_values(spark, folder):
    expected = []
    for field in people.PLACEHOLDER_FIELDS:
        expected += sql_rows(
            folder,
            f"""SELECT '{field}', {field}::VARCHAR, count(*), sum(count(*)) OVER () AS total
            FROM {field.split(".")[0]} WHERE {field} IS NOT NULL GROUP BY {field}
            QUALIFY count(*) > {people.PLACEHOLDER_SHARE} * total""",
        )
    assert rows(people.approx_placeholder_values(spark, folder)) == sorted(expected)


def test_new_event_sites(spark, folder):
    uncovered = dict(sql_rows(folder, f"SELECT zip, supporters FROM ({EVENT_DESERTS})"))
    zips_by_site = defaultdict(set)
    for site, home_zip in sql_rows(
        folder, "SELECT zip_1, zip_2 FROM zip_pairs WHERE distance <= 20"
    ):
        zips_by_site[site].add(home_zip)

    def marginal_gain(site):
        return sum(uncovered.get(home_zip, 0) for home_zip in zips_by_site[site])

    expected, total = [], 0
    while len(expected) < 10 and marginal_gain(
        site := max(sorted(zips_by_site), key=marginal_gain)
    ):
        gains = [
            uncovered.pop(home_zip)
            for home_zip in zips_by_site[site]
            if home_zip in uncovered
        ]
        total += sum(gains)
        expected.append((len(expected) + 1, site, sum(gains), len(gains), total))
    assert expected and rows(geography.new_event_sites(spark, folder)) == expected


def test_list_preview(spark, folder):
    preview = lists.list_preview(spark, folder)
    size_sql = (
        "SELECT table_name, count(*), count(DISTINCT cell) FROM past_lists GROUP BY 1"
    )
    assert rows(preview, "table_name", "row_count", "cells") == sorted(
        sql_rows(folder, size_sql)
    )
    sample_df = preview.drop("row_count", "cells")
    source_rows = sql_rows(
        folder, f"SELECT {', '.join(sample_df.columns)} FROM past_lists"
    )
    assert set(rows(sample_df)) <= set(source_rows)
