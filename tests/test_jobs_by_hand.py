"""Tests for jobs against hand-computed results on a small synthetic campaign.

Accounts 1 to 100 are in ZIP ``crowd``. Account 201 and voter 9 share a phone and are in ``edge``;
the voter also has a record in ``far``, the ZIP of account 202. Account 203 has a malformed ZIP.

======  =====  ===========================================  =====  ====  =====
shift   state  requests                                     crowd  edge  far
======  =====  ===========================================  =====  ====  =====
1       BR     1: one slot; 2 and 8 are duplicates          1      5     20.1
2       CL     3: two slots; 7 (bulk, 30 miles): one        3      20    30
3       BR     4: full                                                   20
4       BR     5, but the shift is cancelled                1
5       BR     6: one slot                                  25
======  =====  ===========================================  =====  ====  =====

At the assumed acceptance rate, each slot requires 100 texts. The accounts in ``crowd`` therefore
fill the quota for shift 1, and the two people in ``edge`` rank 101st and 102nd in its queue.
"""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from muster import ListStore, jobs
from tests.support import (
    LOOKUPS,
    NOW,
    rows,
    make_shift,
    make_allocation_tables,
    write_tables,
)

CROWD_IDS = sorted(f"ak_{account_id}" for account_id in range(1, 101))
P1 = 1005550001
P2 = 1005550002
SHARED = 1005550201
DAY = timedelta(days=1)
EVENT_DAY = date(2020, 3, 5)


def request(request_id, kind, event_id, capacity=None, job=7, **overrides):
    id_col = "ak_event_id" if kind == "bulk" else "mobilize_id"
    return {
        **{
            "request_id": request_id,
            "job_id": job,
            "kind": kind,
            id_col: event_id,
            "capacity": capacity,
        },
        **overrides,
    }


def voter(contact_id, score, zip_code, state, hours, first="TESTY"):
    return {
        **{
            "contact_id": contact_id,
            "person_id": 9,
            "support_int": score,
            "unique_id_flag": True,
        },
        **{"contact_first_name": first, "voter_zip": zip_code, "voter_state": state},
        "contacted_at": hours and NOW - timedelta(hours=hours),
    }


def listed(
    list_name,
    cell,
    external_id=None,
    zip_code=None,
    event_id=None,
    accepted=None,
    day=EVENT_DAY,
):
    invitation = {
        "external_id": external_id,
        "zip": zip_code,
        "ak_event_id": event_id,
        "event_date": day,
    }
    return {
        "table_name": list_name,
        "cell": cell,
        "texted_at": NOW,
        "accepted": accepted,
        **invitation,
    }


MILES = {
    1: {"crowd": 1, "edge": 5, "far": 20.1},
    2: {"crowd": 3, "edge": 20, "far": 30},
    3: {"far": 20},
    4: {"crowd": 1, "01234": 1},
    5: {"crowd": 25},
}
CAMPAIGN = {
    "lookups": [*LOOKUPS, (5, "blocked_name", "%Y"), (6, "blocked_name", "_")],
    "shifts": [
        make_shift(1),
        make_shift(2, state="CL", starts_at=NOW + DAY),
        make_shift(
            3, attendee_count=20, starts_at=NOW + 7 * DAY + timedelta(microseconds=1)
        ),
        make_shift(4, status="cancelled"),
        make_shift(5, starts_at=NOW + 7 * DAY),
    ],
    "shift_links": [(shift_id, 100 + shift_id) for shift_id in (1, 1, 2, 3, 4, 5)],
    "job_requests": [
        request(1, "signup", 101, 1, ak_title="One", event1_link="/e/1"),
        request(2, "signup", 101, 1, ak_title="One", event1_link="/e/1", distance=0),
        request(
            3, "signup", 102, 2, job=8, ak_title="Two", notes="/event/105 /mobilize/105"
        ),
        request(4, "signup", 103, 20, job=8),
        request(5, "signup", 104, 9),
        request(6, "signup", 105, 1),
        request(7, "bulk", 2, 1, job=9, ak_title="Bulk", distance=30, mobilize_id=101),
        request(8, "bulk", 1, 1, ak_title="One", event1_link="/e/1"),
        request(9, "bulk", None, 1),
        request(10, "school", 101, school_name="Oak U"),
        request(11, "school", 102, school_name="Elm U"),
    ],
    "zip_pairs": [
        (f"site{shift_id}", zip_code, float(miles))
        for shift_id, miles_by_zip in MILES.items()
        for zip_code, miles in miles_by_zip.items()
    ],
    "accounts": [
        *((account_id, "Ann", "Lee", "crowd", "BR") for account_id in range(1, 101)),
        (201, "test", "Lee", "edge", "CL"),
        (202, "Amy", "Lee", "far", None),
        (203, None, "Lee", " 1234", "br"),
    ],
    "phones": [
        *(
            (1005550000 + account_id, account_id, None, 1)
            for account_id in [*range(1, 101), 201, 202, 203]
        ),
        (SHARED, None, 9, 1),
    ],
    "contacts": [
        voter(1, 1, "edge", "BR", hours=None),
        voter(2, 2, "far", "BR", hours=1, first="Testy"),
        *[voter(3, 4, "edge", "BR", hours=1)] * 2,
        {
            "contact_id": 4,
            "actionkit_id": 1,
            "support_int": 5,
            "contacted_at": NOW - DAY,
        },
        {"contact_id": 5, "actionkit_id": 1, "support_int": 1, "contacted_at": NOW},
    ],
    "constituents": [
        *[("union_members", "m1", "x" * 30, "lee", P1, "crowd", "BR")] * 2,
        ("union_members", "m2", "Amy", None, None, "far", "CL"),
        ("union_members", None, "bo", None, P2, "crowd", "BR"),
        ("union_members", "m3", "Cy", None, P2, "nowhere", "br"),
        ("nurses", "m4", "Di", None, P2, "crowd", "BR"),
    ],
    "students": [
        {"student_hash": student_hash, "origin": "roster", "institution_name": school}
        for student_hash, school in [
            ("a", "Oak U"),
            ("a", "Oak U"),
            ("b", "OAK U "),
            ("c", "Oak"),
        ]
    ],
    "past_lists": [
        listed("a", f"+1{P1}", "ak_1", "edge", 1, False),
        listed("a", f"{P1}", "ak_1", "far", 1, True),
        listed("a", f"+1{P2}", "ak_2", "edge", 2, False),
        listed("b", f"+1{P1}", "ak_1", "edge", 4, True),
        listed("b", "n/a", "ak_3", None, 99),
        listed("c", f"+1{P1}", "ak_1", "far", 1, False),
        listed("c", f"+1{SHARED}", "ak_201", "edge", 4, day=NOW.date()),
        listed("EXCLUSION", "1005550202"),
    ],
    "ledger": [
        (8, "a", "BR", NOW - 3 * DAY, EVENT_DAY),
        (8, "a", "BR", NOW, EVENT_DAY),
        (1, "b", "NATL", NOW - 2 * DAY, NOW.date()),
        (1, "c", "BR", NOW - DAY, NOW.date()),
        (1, "gone", None, NOW, None),
    ],
}
INVITATION_COLUMNS = "external_id ak_event_id mobilize_id job_id event_title1"
SHIFT_ONE_INVITATIONS = [
    (external_id, "1", 101, "7", "One") for external_id in CROWD_IDS
]

# Maps each job name to the columns to compare and the expected rows (order-insensitive).
EXPECTED = {
    "pull_bulk": (
        INVITATION_COLUMNS,
        [*SHIFT_ONE_INVITATIONS, ("ak_202", "2", 102, "9", "Bulk")],
    ),
    "pull_merged": (
        INVITATION_COLUMNS,
        [
            *SHIFT_ONE_INVITATIONS,
            *(
                (external_id, "2", 102, "8", "Two")
                for external_id in ("ak_201", "dnc_9")
            ),
        ],
    ),
    "pull_bulk_constituency": (
        INVITATION_COLUMNS,
        [("m1", "1", 101, "7", "One"), ("m2", "2", 102, "9", "Bulk")],
    ),
    "pull_merged_constituency": (
        "external_id ak_event_id job_id cell",
        [("m1", "1", "7", f"+1{P1}"), ("m2", "2", "9", None)],
    ),
    "pull_state_constituency": (
        "external_id firstname lastname cell state1",
        [
            *[("m1", "X" + "x" * 24, "lee", f"+1{P1}", "BR")] * 2,
            ("m2", "friend", None, None, "CL"),
            (None, "Bo", None, f"+1{P2}", "BR"),
        ],
    ),
    "filtered_shifts": (
        "filter_name event_id",
        [
            *[("date_range", 2), ("date_range", 5), ("date_abs", 2)],
            *(("state_in", shift_id) for shift_id in (1, 2, 3, 5)),
            *[("ak_id_in", 1), ("ak_id_in", 2), ("mob_id_in", 5), ("combined", 5)],
        ],
    ),
    "merged_shifts": (
        "event_id job_id radius capacity event_title",
        [
            *[(1, 7, 20, 1, "One"), (2, 8, 20, 2, "Two"), (2, 9, 30, 1, "Bulk")],
            *[(3, 8, 20, 20, None), (5, 7, 20, 1, None)],
        ],
    ),
    "pending_job_shifts": (
        "job_id request_id event_id radius",
        [(7, 2, 1, 20), (7, 6, 5, 20)],
    ),
    "request_listing": (
        "request_id distance title link",
        [
            *[(1, None, "One", "go.example/e/1"), (2, 0, "One", "go.example/e/1")],
            *[
                (3, None, "Two", None),
                *((request_id, None, None, None) for request_id in (4, 5, 6)),
            ],
        ],
    ),
    "request_diagnosis": (
        "request_id named_shifts usable_shifts open_shifts people verdict",
        [
            *((request_id, 1, 1, 1, 102, "ok") for request_id in (1, 2, 3, 8)),
            (4, 1, 1, 0, 0, "full"),
            (5, 1, 0, 0, 0, "not_eligible"),
            (6, 1, 1, 1, 0, "nobody_in_range"),
            (7, 1, 1, 1, 103, "ok"),
            (9, 0, 0, 0, 0, "no_shift"),
        ],
    ),
    "same_state_assignment": (
        "external_id event_id proximity_rank queue_position state",
        [
            *(
                (external_id, 1, 1, position, "BR")
                for position, external_id in enumerate(CROWD_IDS, 1)
            ),
            ("ak_201", 2, 1, 1, "CL"),
        ],
    ),
    "acceptance_rate_sweep": (
        "rate proximity_rank people",
        [
            (Decimal(rate), rank, people)
            for rate, counts_by_rank in {
                "0.005": (102, 0),
                "0.01": (100, 2),
                "0.02": (50, 50),
                "0.07": (14, 14),
                "0.5": (2, 2),
            }.items()
            for rank, people in enumerate((*counts_by_rank, 0, 0, 0), 1)
        ],
    ),
    "audience_outcomes": (
        "*",
        [
            *((external_id, "assigned", 2, 1.0, 1) for external_id in CROWD_IDS),
            ("ak_201", "assigned", 2, 5.0, 2),
            ("dnc_9", "assigned", 3, 5.0, 2),
            ("ak_202", "all_full", 1, 20.0, None),
            ("ak_203", "out_of_range", 0, None, None),
        ],
    ),
    "shift_fill_report": (
        "*",
        [
            *[(1, 100, 100, 100, 0, "met"), (2, 200, 2, 0, -198, "short")],
            *[(3, 0, 0, 0, 0, "full"), (5, 100, 0, 0, -100, "unreached")],
        ],
    ),
    "stage_counts": (
        "stage row_count",
        [
            *[("shifts", 5), ("audience", 105), ("matches", 308)],
            *[("candidates", 206), ("assigned", 102), ("listed", 102)],
        ],
    ),
    "turnout_rollup": (
        "depth event_state event_date people phones shifts mean_distance",
        [
            (0, None, None, 102, 101, 2, 140 / 102),
            *((depth, "BR", None, 100, 100, 1, 1.0) for depth in (1, 2)),
            *((depth, "CL", None, 2, 1, 1, 20.0) for depth in (1, 2)),
            (3, "BR", EVENT_DAY, 100, 100, 1, 1.0),
            (3, "CL", date(2020, 2, 25), 2, 1, 1, 20.0),
        ],
    ),
    "competing_events": (
        "*",
        [
            (101, 102, 102, 1.0, 100, 2),
            (101, 103, 1, 1 / 103, 0, 0),
            (102, 103, 1, 1 / 103, 1, 0),
        ],
    ),
    "independent_event_groups": (
        "*",
        [(event, 101, 3, 103) for event in (101, 102, 103)],
    ),
    "radius_needed": (
        "*",
        [(1, 100, 103, 1.0, 100), (2, 200, 103, None, None), (5, 100, 100, 25.0, 100)],
    ),
    "event_deserts": ("*", [("far", 2, 20.1)]),
    "stale_invitations": (
        "*",
        [("b", f"+1{P1}", "edge", 4, 1, 5.0), ("b", "n/a", None, 99, None, None)],
    ),
    "exclusion_breaches": ("*", [("c", P1, 2, "a")]),
    "list_overlap": (
        "*",
        [
            ("a", "b", 2, 1, 1, 1 / 2),
            ("a", "c", 2, 2, 1, 1 / 3),
            ("b", "c", 1, 2, 1, 1 / 2),
        ],
    ),
    "ledger_audit": (
        "table_name list_rows pulls finding",
        [
            *[("a", 3, 2, "recorded_again"), ("b", 2, 1, "ok"), ("c", 2, 1, "ok")],
            *[("EXCLUSION", 1, 0, "unrecorded"), ("gone", 0, 1, "no_rows")],
        ],
    ),
    "acceptance_by_segment": (
        "band invitations acceptances times_assumed",
        [
            ("near", 1, 1, 100),
            ("middle", 1, 0, 0),
            ("far", 1, 0, 0),
            ("unknown", 1, 1, 100),
        ],
    ),
    "shared_phones": ("*", [(SHARED, 1, 1, 2, "ak_201")]),
    "opposed_supporters": ("*", [("dnc_9", 4, datetime(2020, 2, 24, 11), 2, 1)]),
    "remaining_audience": (
        "state people free_people free_phones",
        [("BR", 101, 99, 99), ("CL", 1, 1, 1), ("br", 1, 1, 1), (None, 1, 0, 0)],
    ),
    "blocked_name_hits": (
        "*",
        [("test%", 3, 2, 3, 1), ("%Y", 3, 2, 3, 1), ("_", 0, 0, 0, 0)],
    ),
    "repairable_zips": ("*", [(" 1234", "01234", 1)]),
    "school_mapping_check": ("*", [("Oak U", 1, 1, 1), ("Elm U", 1, 0, 0)]),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs in a thread pool, since each mostly waits on small Spark jobs."""
    input_dir = write_tables(tmp_path_factory.mktemp("campaign"), **CAMPAIGN)
    selected = [
        item
        for item in request.session.items
        if item.originalname == "test_job_by_hand"
    ]

    def run_job(name):
        return rows(jobs.catalog()[name](spark, input_dir), *EXPECTED[name][0].split())

    pool = ThreadPoolExecutor(6)
    yield {
        item.callspec.id: pool.submit(run_job, item.callspec.id) for item in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_by_hand(results, name):
    assert Counter(results[name].result()) == Counter(EXPECTED[name][1])


def test_pull_by_job_uses_only_selected_requests_scores_and_copy(spark, tmp_path):
    tables = make_allocation_tables(
        {n: {n: 1} for n in range(1, 7)}, dict.fromkeys(range(1, 7), 1)
    )
    tomorrow = NOW.date() + DAY
    overrides = [(455, tomorrow), (463, tomorrow), (464, tomorrow), (7, tomorrow)]
    for row, override in zip(
        tables["job_requests"], [*overrides, (455, NOW.date()), (455, None)]
    ):
        row["job_id"], row["latest"] = override
    tables["job_requests"] += [
        request(10, "copy", 101, job=463, ak_title="Another job's"),
        request(11, "copy", 101, job=455, ak_title="Its own", combo="Overridden."),
        request(12, "copy", 101, job=455, ak_title="Entered later"),
        request(13, "copy", 102, job=463),
        request(14, "copy", 102, job=463, ak_title="Entered later"),
    ]
    tables["lookups"] = [*LOOKUPS, (9, "category", "debate-night", "debate-night")]
    tables["shifts"][2]["campaign_id"] = 9
    tables["contacts"] = [
        {**voter(n, n, "home1", "BR", 1), "person_id": n} for n in (1, 2)
    ]
    tables["phones"] += [(SHARED + n, None, n, 1) for n in (1, 2)]

    input_dir = write_tables(tmp_path / "tables", **tables)
    result_df = jobs.pulls.pull_by_job(spark, input_dir, str(tmp_path))
    assert rows(result_df, "external_id", "event_title1") == [
        ("ak_1", "Its own"),
        ("ak_2", "Request 2"),
        ("ak_3", "Debate Watch Party"),
        ("dnc_1", "Its own"),
    ]
    assert set(rows(result_df, "combo_meal1")) == {("We'll text you the address.",)}
    report_df = (
        ListStore(spark, str(tmp_path)).report("t20200224_by_job", "requests").read()
    )
    assert rows(report_df, "request_id") == [(1,), (2,), (3,), (5,), (6,)]
