"""Tests for publishing pulls: stored output, write order, and rerun and restart behavior."""

from datetime import date, datetime, timedelta

import pytest

from muster import (
    EmptyPull,
    InvalidSetting,
    ListStore,
    Pull,
    PullSpec,
    Rules,
    ScheduleSpec,
    SchemaMismatch,
    StatewideSpec,
    Wording,
    publish_statewide,
    run_cascade,
    run_schedule,
)
from muster.operators.audiences import members
from muster.operators.exclusions import recent_asks
from muster.operators.venues import tidy_venue
from muster.plans.cascade import PullStatus, cascade_steps
from muster.sources.schemas import MEMBERS
from tests.support import (
    NOW,
    make_df,
    rows,
    make_shift,
    make_sources,
    make_allocation_tables,
)

EVENT_DAY = date(2020, 3, 5)
THREE_NEIGHBOURS = {1: {1: 1, 2: 5}, 2: {1: 2, 2: 5}, 3: {1: 3, 2: 5}}


@pytest.fixture
def tables():
    return make_allocation_tables(
        THREE_NEIGHBOURS, {1: 2, 2: 5}, priorities={1: 1, 2: 2}
    )


@pytest.fixture
def store(spark, tmp_path):
    return ListStore(spark, str(tmp_path))


@pytest.fixture
def pull(spark, tables, tmp_path):
    def make_pull(name="list", as_of=NOW, audience=None, **settings):
        sources = make_sources(spark, **tables)
        spec = PullSpec(name, as_of, rules=Rules(rate=1), **settings)
        return Pull(
            sources, ListStore(spark, str(tmp_path), sources), spec, audience=audience
        )

    return make_pull


def people(df):
    return [external_id for (external_id,) in rows(df, "external_id")]


def test_publish_writes_formatted_rows_ledger_and_coverage(pull, store):
    row = pull().publish().filter("external_id = 'ak_1'").first()
    assert row[:12] == (
        *(
            "Ann",
            "O'Neil",
            "+11005550001",
            "home1",
            "ak_1",
            "Brevania",
            "Thursday, Mar 5",
        ),
        *("9:05 AM", "1 Elm St", "Library", "Elm Falls", "Request 1"),
    )
    assert rows(store.ledger()) == [(7, "list", "BR", NOW, EVENT_DAY)]
    coverage_df = store.report("list", "coverage").read()
    assert rows(coverage_df, "event_id", "assigned_users") == [(1, 2), (2, 1)]


def test_rerun_overwrites_list_without_excluding_itself(pull, store):
    rerun_at = NOW + timedelta(hours=1)
    assert rows(pull().publish()) == rows(pull(as_of=rerun_at).publish())
    assert store.names() == ["list"]
    assert rows(store.ledger()) == [(7, "list", "BR", rerun_at, EVENT_DAY)]


def test_list_excludes_recipients_until_start_of_last_event_day(pull):
    pull("first", filters={"ak_id_in": 1}).publish()
    assert people(pull(as_of=datetime(2020, 3, 4, 23, 59)).audience) == ["ak_3"]
    assert people(pull(as_of=datetime(2020, 3, 5)).audience) == ["ak_1", "ak_2", "ak_3"]


def test_archived_and_imported_lists_can_be_excluded(pull, tables, store, tmp_path):
    tables["past_lists"] = [
        {"table_name": "old", "cell": cell} for cell in ("1005550001", "n/a")
    ]
    (tmp_path / "staff.csv").write_text("table_name,cell\nDNT_staff,+11005550002\n")
    store.imported.import_files(str(tmp_path / "staff.csv"))

    assert people(pull(exclusions=["old"], exclude_containing="DNT").publish()) == [
        "ak_3"
    ]
    excluded = rows(store.report("list", "excluded_lists").read())
    assert excluded == [("DNT_staff", "marked"), ("old", "named")]
    assert rows(store.report("list", "keyless_cells").read()) == [
        ("old", "n/a", "too_short", 1)
    ]


def test_ask_cap_excludes_capped_phones_and_deduplicates_shared_phones(pull, tables):
    tables["phones"].append((1005550002, None, 7, 1))
    tables["contacts"] = [{"person_id": 7, "support_int": 1, "unique_id_flag": True}]
    tables["past_lists"] = [
        {"table_name": name, "cell": cell, "texted_at": NOW - timedelta(days)}
        for cell, ages in {"+11005550001": (0, 6), "+11005550002": (0, 7)}.items()
        for name, days in zip("ab", ages)
    ]
    assert people(pull().audience) == ["ak_1", "ak_2", "ak_3", "dnc_7"]
    assert people(pull(weekly_ask_cap=2).audience) == ["ak_2", "ak_3"]


def test_unknown_exclusion_list_fails_pull(pull, store):
    with pytest.raises(InvalidSetting, match="opt_outs"):
        pull(exclusions=["opt_outs"]).publish()
    assert store.names() == []


@pytest.mark.parametrize(
    "emptied, settings, reason",
    [
        ("shifts", {}, "no shift"),
        ("zip_pairs", {}, "nobody"),
        ("students", {"variant": "students", "job_id": 1}, "school"),
    ],
)
def test_empty_stage_publishes_nothing(
    pull, tables, tmp_path, emptied, settings, reason
):
    tables[emptied] = []
    with pytest.raises(EmptyPull, match=reason):
        pull(**settings).publish()
    assert list(tmp_path.iterdir()) == []


def test_ledger_records_shifts_with_no_assignments(pull, tables, store):
    tables["shifts"] = [make_shift(1, state=None), make_shift(2, attendee_count=5)]
    assert pull().publish().isEmpty()
    assert rows(store.ledger(), "state") == [(None,), ("BR",)]


def test_wording_overrides_preserve_special_characters(pull):
    special_text = 'it\'s "50%" {off}; \\ -- ${x}'
    wording = Wording(venue=special_text, title=special_text, link_to_shift=True)
    message = pull(variant="adhoc", job_id=1, wording=wording).rows.first()
    assert (message.venue1, message.event_title1) == (special_text, special_text)
    assert message.combo_meal1 == "We'll meet at Library at 1 Elm St."
    assert message.link1 == "/event/phone-bank/1"


def test_wording_supports_job_specific_copy_and_custom_venue_cleaner(pull, tables):
    tables["shifts"] = [make_shift(1, venue="field hq")]
    tables["job_requests"] = [
        {
            "request_id": n,
            "job_id": n,
            "kind": "copy",
            "mobilize_id": 101,
            "ak_title": f"T{n}",
        }
        for n in (1, 2)
    ]
    wording = Wording(curated_job_id=2, clean_venue=tidy_venue)
    message = pull(variant="adhoc", job_id=2, wording=wording).rows.first()
    assert (message.event_title1, message.venue1) == ("T2", "Field HQ")


def test_out_of_range_students_of_specified_school_are_queued_last(pull, tables):
    tables["students"] = [
        {
            "student_hash": name,
            "origin": "roster",
            "zip": zip_code,
            "institution_name": school,
        }
        for name, zip_code, school in [
            ("a", None, "Oak U"),
            ("b", "home3", None),
            ("c", "x", "OAK U"),
        ]
    ]
    student_pull = pull(variant="students", job_id=1, schools=[(101, "Oak U")])
    queue = rows(student_pull.assignment, "queue_position", "external_id", "distance")
    assert queue == [(1, "student_b", 3.0), (2, "student_a", None)]


def test_supplied_audience_requires_full_members_schema(spark, pull):
    members_df = make_df(spark, MEMBERS, [("m1", "bo", "lee", None, "home1", "BR")] * 2)
    invited_df = pull(variant="constituency", audience=members(members_df)).rows
    assert rows(invited_df, "external_id", "firstname", "cell") == [("m1", "Bo", None)]
    with pytest.raises(SchemaMismatch, match="zip"):
        members(members_df.drop("zip"))
    with pytest.raises(InvalidSetting, match="constituency"):
        pull(variant="constituency").publish()


def test_statewide_list_has_one_ledger_entry_per_state_present(spark, tables, store):
    spec = StatewideSpec(
        "all", NOW, ["BR", "CL"], "/go", "Tuesday", "7:00 AM", 9, "20200303"
    )
    for _ in range(2):
        list_df = publish_statewide(make_sources(spark, **tables), store, spec)
    assert (
        rows(list_df, "firstname", "lastname", "link1")
        == [("Ann", "o'neil", "/go")] * 3
    )
    assert rows(store.ledger()) == [(9, "all", "BR", NOW, date(2020, 3, 3))]


def make_tier_specs(as_of=NOW, priorities=(1, 9, 2)):
    return [
        PullSpec(
            f"tier{priority}",
            as_of,
            filters={"priority_in": priority},
            rules={"rate": 1},
        )
        for priority in priorities
    ]


def test_interrupted_cascade_resumes_from_store(spark, tables, store, tmp_path):
    tables["phones"][0] = (5550001, 1, None, 1)
    sources = make_sources(spark, **tables)
    for step in cascade_steps(sources, store, make_tier_specs()):
        if step == ("tier2", PullStatus.STORED):
            break
    assert rows(store.ledger(), "table_name") == [("tier1",)]
    list_files = set((tmp_path / "lists").rglob("*"))

    assert run_cascade(sources, store, make_tier_specs()) == ["tier1", "tier2"]
    assert set((tmp_path / "lists").rglob("*")) == list_files
    assert rows(store.ledger(), "table_name") == [("tier1",), ("tier2",)]
    assert people(store.table("tier1").read()) == ["ak_1", "ak_2"]
    assert people(store.table("tier2").read()) == ["ak_3"]

    all_files = set(tmp_path.rglob("*"))
    run_cascade(sources, store, make_tier_specs())
    assert set(tmp_path.rglob("*")) == all_files


def test_new_cascade_does_not_exclude_its_own_previous_lists(spark, tables, store):
    sources = make_sources(spark, **tables)
    run_cascade(sources, store, make_tier_specs(priorities=[2]))
    run_cascade(
        sources, store, make_tier_specs(NOW + timedelta(days=1), priorities=[1, 2])
    )
    assert people(store.table("tier1").read()) == ["ak_1", "ak_2"]
    assert people(store.table("tier2").read()) == ["ak_3"]


def test_resume_recomputes_lists_downstream_of_replaced_list(spark, tables, store):
    specs = make_tier_specs(priorities=[1, 2])
    run_cascade(make_sources(spark, **tables), store, specs)
    tables["job_requests"][0]["capacity"] = 1
    tables["shifts"][0] = make_shift(1, state="CL", starts_at=datetime(2020, 3, 20, 9))
    new_sources = make_sources(spark, **tables)
    assert next(cascade_steps(new_sources, store, specs, resume=False)) == (
        "tier1",
        PullStatus.STORED,
    )

    run_cascade(new_sources, store, specs)
    assert people(store.table("tier2").read()) == ["ak_2", "ak_3"]
    assert rows(store.ledger()) == [
        (7, "tier1", "CL", NOW, date(2020, 3, 20)),
        (7, "tier2", "BR", NOW, EVENT_DAY),
    ]


def test_schedule_caps_phone_at_two_asks_and_is_idempotent(spark, store):
    tables = make_allocation_tables(
        {1: {1: 1, 2: 1, 4: 1}, 2: {4: 1}}, {1: 9, 2: 9, 4: 9}
    )
    tables["shifts"] = [
        make_shift(n, starts_at=NOW + timedelta(days=n)) for n in (1, 2, 4)
    ]
    sources = make_sources(spark, **tables)
    times = [NOW + timedelta(days=n) for n in range(4)]

    def run(pull_times):
        schedule = ScheduleSpec(
            "daily", pull_times, days_ahead=1, pull={"exclude_active": False}
        )
        names = run_schedule(sources, store, schedule)
        return {name[7:9]: people(store.table(name).read()) for name in names}

    assert run(times) == {"24": ["ak_1"], "25": ["ak_1"], "27": ["ak_2"]}
    ledger = rows(store.ledger())
    assert run(times[1]) == {"25": ["ak_1"]}
    assert rows(store.ledger()) == ledger and len(ledger) == 3


@pytest.mark.parametrize(
    "changes",
    [
        {"pull_times": []},
        {"pull_times": [NOW, NOW + timedelta(hours=1)]},
        {"ask_cap": 0},
        {"pull": {"name": "mine"}},
        {"pull": {"radius": 5}},
    ],
)
def test_invalid_schedule_is_rejected(changes):
    with pytest.raises(InvalidSetting):
        ScheduleSpec.of({"label": "daily", "pull_times": [NOW], **changes})


def test_out_of_range_people_are_filtered_before_matching(pull, tables):
    tables["accounts"] += [(n, "far", "away", "elsewhere", "BR") for n in range(10, 60)]
    tables["phones"] += [(1005550000 + n, n, None, 1) for n in range(10, 60)]
    local_pull = pull()
    assert local_pull.audience.count() == 53
    assert people(local_pull.matching.names) == ["ak_1", "ak_2", "ak_3"]


def test_recent_asks_ignores_lists_that_first_texted_phone_before_weekly_window(spark):
    ages = [
        ("old", 20),
        ("long", 9),
        ("long", 2),
        ("new", 1),
        (None, 3),
        ("planned", -1),
    ]
    texts = [(name, "+11005550001", NOW - timedelta(days)) for name, days in ages]
    texts_df = make_df(
        spark, "table_name string, cell string, texted_at timestamp_ntz", texts
    )
    assert rows(recent_asks(texts_df, NOW)) == [(1005550001, 2)]


def test_resumed_cascade_does_not_recompute_audience(spark, tables, store):
    next(cascade_steps(make_sources(spark, **tables), store, make_tier_specs()))
    sources_without_people = make_sources(
        spark, **(tables | {"accounts": [], "phones": []})
    )
    assert run_cascade(sources_without_people, store, make_tier_specs()) == [
        "tier1",
        "tier2",
    ]
    assert people(store.table("tier2").read()) == ["ak_3"]


def test_list_plan_shuffles_name_columns_once(strained, tables, tmp_path, capsys):
    store = ListStore(strained, str(tmp_path))
    list_df = Pull(make_sources(strained, **tables), store, PullSpec("list", NOW)).rows
    list_df.explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")
    assert (
        sum(") Exchange\n" in node and "last_name" in node for node in plan_nodes) == 1
    )
    assert people(list_df) == ["ak_1", "ak_2", "ak_3"]
