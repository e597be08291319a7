"""Jobs that publish lists. Each returns the data it wrote."""

from __future__ import annotations

import logging
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from muster.errors import EmptyPull
from muster.jobs.campaign import (
    COMING_WEEK,
    EXCLUSION_MARK,
    FOCUS_STATES,
    MEMBER_CONSTITUENCY,
    NOW,
    WEEKLY_LIST,
    Campaign,
    resolve_output_folder,
)
from muster.models import acceptance
from muster.plans.cascade import PullStatus, cascade_steps, run_cascade
from muster.plans.corrections import Correction, correct
from muster.plans.drafts import REVIEW_SHEET, approve, prepare
from muster.plans.pull import REQUESTED_LIST_SCHEMA, Pull
from muster.plans.schedule import run_schedule
from muster.plans.spec import PullSpec, ScheduleSpec, StatewideSpec
from muster.plans.statewide import publish_statewide
from muster.session import run_concurrently, literal_table, union_all
from muster.settings import Pin, Rules, ShiftFilters, Wording
from muster.sources.tables import Sources
from muster.storage.csv_files import CsvExport, resolve_archive_path
from muster.storage.lists import ListStore
from muster.storage.scratch import materialize

log = logging.getLogger(__name__)

NEXT_TEN_DAYS = ShiftFilters(date_range=(0, 10))
PRIORITY_TIERS = (
    ShiftFilters(priority_in=1),
    ShiftFilters(priority_in=2),
    ShiftFilters(priority_not_in=(1, 2)),
)
CURRENT_JOBS = (455, 463, 464)
WEEKLY_PULL = PullSpec(
    WEEKLY_LIST, NOW, filters=COMING_WEEK, exclude_containing=EXCLUSION_MARK
)
DAILY_PULLS = ScheduleSpec(
    "daily",
    [NOW + timedelta(day) for day in range(7)],
    pull={"exclude_containing": EXCLUSION_MARK},
)
EARLY_VOTING = {
    "states": FOCUS_STATES,
    "link": "/go/vote-early",
    "day": "Tuesday, Mar 3",
    "time": "7:00 AM",
    "event_date": date(2020, 3, 3),
}


def pull_requested(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Invite each supporter to at most one nearby requested shift with remaining capacity."""
    return _run(spark, data_dir, output, _build_pull_spec("requested"))


def pull_by_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the routine pull for current jobs' open requests, with per-job copy and title fixes."""
    sources = Sources.from_folder(spark, data_dir)
    store = ListStore(spark, resolve_output_folder(spark, output))
    open_request_ids = sources.job_requests.filter(col("latest") > NOW.date()).select(
        "request_id"
    )
    spec = _build_pull_spec(
        "by_job",
        filters=ShiftFilters(job_id_in=CURRENT_JOBS, req_id_in=open_request_ids),
        voter_scores=(1,),
        wording=Wording(sentence="We'll text you the address.", own_job_copy=True),
    )
    published_df = _publish(Pull(sources, store, spec))
    if published_df.isEmpty():
        return published_df
    title_correction = Correction.where_containing(
        "event_title1", "debate", "Debate Watch Party", within="event_category1"
    )
    return correct(store.table(spec.name), [title_correction])


def pull_bulk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Invite supporters for bulk requests, each of which targets a single shift."""
    return _run(spark, data_dir, output, _build_pull_spec("bulk", variant="bulk"))


def pull_merged(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Allocate one pool of supporters across both event-level and shift-level requests."""
    return _run(spark, data_dir, output, _build_pull_spec("merged", variant="merged"))


def pull_constituency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Invite union members to requested events."""
    spec = _build_pull_spec(
        "members", variant="constituency", constituency=MEMBER_CONSTITUENCY
    )
    return _run(spark, data_dir, output, spec)


def pull_bulk_constituency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Invite union members to the shifts targeted by bulk requests."""
    spec = _build_pull_spec(
        "members_bulk", variant="bulk_constituency", constituency=MEMBER_CONSTITUENCY
    )
    return _run(spark, data_dir, output, spec)


def pull_merged_constituency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Invite union members for both sign-up and bulk requests."""
    spec = _build_pull_spec(
        "members_merged",
        variant="merged_constituency",
        constituency=MEMBER_CONSTITUENCY,
    )
    return _run(spark, data_dir, output, spec)


def pull_adhoc(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Invite supporters to all shifts in the next ten days, with generated message text."""
    spec = _build_pull_spec("adhoc", variant="adhoc", job_id=900, filters=NEXT_TEN_DAYS)
    return _run(spark, data_dir, output, spec)


def pull_students(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Invite students to campus events near their home or at their own school."""
    return _run(
        spark,
        data_dir,
        output,
        _build_pull_spec("students", variant="students", job_id=901),
    )


def pull_from_pasted_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fill events linked in organizers' notes to a capacity of 25, excluding do-not-text lists."""
    spec = _build_pull_spec(
        "pasted",
        variant="adhoc",
        job_id=904,
        capacity=25,
        filters=ShiftFilters(mob_id_in=Campaign(spark, data_dir).pasted_ids),
        exclude_containing=EXCLUSION_MARK,
    )
    return _run(spark, data_dir, output, spec)


def pull_pinned(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main pull, assigning the shift with the most candidates its 999 nearest."""
    return _run(spark, data_dir, output, _build_pull_spec("pinned", pin=Pin()))


def pull_pinned_nearest_only(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a pinned pull, skipping pinned candidates for whom the shift is not the nearest."""
    return _run(
        spark,
        data_dir,
        output,
        _build_pull_spec("pinned_nearest", pin=Pin(nearest_only=True)),
    )


def pull_with_overrides(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pull special events, including unlisted shifts, with a fixed venue/title and shift links."""
    spec = _build_pull_spec(
        "special",
        variant="adhoc",
        job_id=905,
        capacity=30,
        filters=NEXT_TEN_DAYS,
        rules=Rules(radius=15),
        listed_only=False,
        wording=Wording(
            venue="the Field Office", title="Barnstorm", link_to_shift=True
        ),
    )
    return _run(spark, data_dir, output, spec)


def pull_with_auto_exclusions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Run the weekly pull: exclude active lists, allocate, report, publish, record and export."""
    sources = Sources.from_folder(spark, data_dir)
    list_name = WEEKLY_PULL.name
    store = ListStore(spark, resolve_output_folder(spark, output), history=sources)
    export = CsvExport(
        spark,
        store.export_path(list_name),
        resolve_archive_path(spark, store.root, archive),
    )
    published_df = _publish(Pull(sources, store, WEEKLY_PULL))
    if store.is_stored(list_name, NOW):
        export.write(store.table(list_name).read())
    return published_df


def review_before_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Draft the weekly list, approve it using only stored data, and return its review sheet."""
    sources = Sources.from_folder(spark, data_dir)
    root = resolve_output_folder(spark, output)
    draft = prepare(Pull(sources, ListStore(spark, root, history=sources), WEEKLY_PULL))
    try:
        approve(ListStore(spark, root), WEEKLY_PULL.name, draft.id)
    except EmptyPull as exc:
        log.warning("%s; nothing was published", exc)
    return draft.report(REVIEW_SHEET)


def pull_with_learned_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fill each requested shift until predicted acceptance probabilities sum to its open slots."""
    sources = Sources.from_folder(spark, data_dir)
    store = ListStore(spark, resolve_output_folder(spark, output))
    model = acceptance.AcceptanceModel.learn(sources, before=NOW)
    model.save(spark, f"{store.root}/models/acceptance")
    allocator = acceptance.LearnedRateAllocator(model, sources.contacts, NOW)
    pull = Pull(sources, store, _build_pull_spec("learned"), allocator=allocator)
    if not pull.matching.candidates.isEmpty():
        expected_turnout = acceptance.expected_turnout(pull.assignment, pull.shifts)
        store.report(pull.spec.name, "expected_turnout").write(expected_turnout)
    return _publish(pull)


def pull_statewide(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the early-voting list for all supporters in the focus states."""
    spec = StatewideSpec(_build_list_name("statewide"), NOW, job_id=902, **EARLY_VOTING)
    return _run_statewide(spark, data_dir, output, spec)


def pull_state_constituency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the early-voting list for all union members in the focus states."""
    spec = StatewideSpec(
        _build_list_name("state_members"),
        NOW,
        job_id=903,
        constituency=MEMBER_CONSTITUENCY,
        **EARLY_VOTING,
    )
    return _run_statewide(spark, data_dir, output, spec)


def pull_cascade(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pull requests by priority tier (1, 2, then all others), each from the remaining audience."""
    sources = Sources.from_folder(spark, data_dir)
    tiers = _build_tier_specs()
    store = ListStore(spark, resolve_output_folder(spark, output))
    published_names = run_cascade(sources, store, tiers, resume=False)
    list_dfs = (
        store.table(spec.name).read().withColumn("tier", lit(tier))
        for tier, spec in enumerate(tiers, start=1)
        if spec.name in published_names
    )
    empty_df = literal_table(spark, {"tier": "int", **REQUESTED_LIST_SCHEMA})
    return union_all([empty_df, *list_dfs])


def pull_cascade_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a failure before tier 2 is recorded, resume the cascade and return the ledger."""
    sources = Sources.from_folder(spark, data_dir)
    tiers = _build_tier_specs()
    root = resolve_output_folder(spark, output)
    for step in cascade_steps(sources, ListStore(spark, root), tiers, resume=False):
        if step == (tiers[1].name, PullStatus.STORED):
            break

    store = ListStore(spark, root)
    run_cascade(sources, store, tiers)
    ledger = store.ledger()
    counts = (
        store.cells(ledger).groupBy("table_name").agg(count("*").alias("list_rows"))
    )
    return ledger.join(counts, "table_name", "left").fillna(0, ["list_rows"])


def pull_daily_schedule(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pull daily for a week, two days ahead, capping each phone at two asks in seven days."""
    sources = Sources.from_folder(spark, data_dir)
    store = ListStore(spark, resolve_output_folder(spark, output), history=sources)
    published_names = run_schedule(sources, store, DAILY_PULLS)
    list_dfs = (
        store.table(name).read().withColumn("table_name", lit(name))
        for name in published_names
    )
    return union_all(
        [
            literal_table(spark, {"table_name": "string", **REQUESTED_LIST_SCHEMA}),
            *list_dfs,
        ]
    )


def ledger_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import the source ledger and upsert the weekly list twice to simulate a rerun."""
    campaign = Campaign(spark, data_dir)
    store = ListStore(spark, resolve_output_folder(spark, output))
    store.own_ledger.adopt(campaign.sources.ledger)
    pull = Pull(
        campaign.sources, store, PullSpec(WEEKLY_LIST, NOW, filters=COMING_WEEK)
    )
    pull.record()
    pull.record()
    return store.ledger()


def ledger_concurrent_writers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import the source ledger and concurrently record one list per job, the first one twice."""
    sources = Sources.from_folder(spark, data_dir)
    root = resolve_output_folder(spark, output)
    store = ListStore(spark, root)
    store.own_ledger.adopt(sources.ledger)
    entries = materialize(
        Pull(sources, store, _build_pull_spec("all_jobs")).ledger_entries, "entries"
    )
    job_ids = sorted(
        job_id for (job_id,) in entries.select("job_id").distinct().collect()
    )

    def record_job(job_id: int) -> None:
        job_entries = entries.filter(col("job_id") == job_id)
        ListStore(spark, root).record(
            _build_list_name(f"job_{job_id}"), job_entries, NOW
        )

    run_concurrently(
        spark, *(partial(record_job, job_id) for job_id in job_ids[:1] + job_ids)
    )
    return store.ledger()


def _build_list_name(label: str) -> str:
    return f"t{NOW:%Y%m%d}_{label}"


def _build_pull_spec(label: str, **settings) -> PullSpec:
    return PullSpec(_build_list_name(label), NOW, exclude_active=False, **settings)


def _build_tier_specs() -> list[PullSpec]:
    return [
        _build_pull_spec(f"tier{n}", filters=tier)
        for n, tier in enumerate(PRIORITY_TIERS, start=1)
    ]


def _run(
    spark: SparkSession, data_dir: str, output: str | None, spec: PullSpec
) -> DataFrame:
    sources = Sources.from_folder(spark, data_dir)
    store = ListStore(spark, resolve_output_folder(spark, output), history=sources)
    return _publish(Pull(sources, store, spec))


def _run_statewide(
    spark: SparkSession, data_dir: str, output: str | None, spec: StatewideSpec
) -> DataFrame:
    sources = Sources.from_folder(spark, data_dir)
    return publish_statewide(
        sources, ListStore(spark, resolve_output_folder(spark, output)), spec
    )


def _publish(pull: Pull) -> DataFrame:
    """Publish and return the list, or return an empty DataFrame if there is nothing to publish."""
    try:
        return pull.publish()
    except EmptyPull as exc:
        log.warning("%s; nothing was published", exc)
        return literal_table(pull.sources.spark, pull.layout)
