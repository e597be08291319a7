"""The pull pipeline, which builds and publishes an invitation list from requests and supporters."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import cached_property, partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from muster.errors import EmptyPull, InvalidSetting
from muster.functions.phones import parse_cell_number
from muster.operators import audiences, exclusions, messages
from muster.operators import shifts as shift_operators
from muster.operators.allocation import apply_pin
from muster.operators.blocked_names import mark_blocked
from muster.operators.matching import (
    MatchResult,
    match_by_radius,
    match_by_radius_or_school,
    prefilter_near_shifts,
)
from muster.operators.shifts import DOWNSTREAM_IDS, SELECTION_KEY
from muster.operators.skew import find_hot_groups, salted_join
from muster.plans.allocators import ALLOCATORS, Allocator
from muster.plans.spec import Audience, PullSpec
from muster.reports.allocation import coverage, review_sheet, build_shift_sheet
from muster.session import run_concurrently, literal_table, union_all
from muster.sources.lookups import blocked_name_patterns
from muster.sources.schemas import (
    AUDIENCE_SCHEMA,
    STUDENT_AUDIENCE_SCHEMA,
    Schema,
    conform_to_schema,
)
from muster.sources.tables import Sources
from muster.storage.lists import ListStore
from muster.storage.scratch import materialize, get_observed_metrics

log = logging.getLogger(__name__)

# Output schemas that the texting tool expects, for request-based lists and for all others.
_LEADING_COLUMNS = (
    "firstname",
    "lastname",
    "cell",
    "zip",
    "external_id",
    "state1",
    "day1",
    "time1",
)
_EVENT_COLUMNS = ("event_title1", "combo_meal1", "event_category1", "link1")
_ID_COLUMNS = ("mobilize_id", *DOWNSTREAM_IDS)
REQUESTED_LIST_SCHEMA: Schema = {
    **dict.fromkeys(
        (*_LEADING_COLUMNS, "address1", "venue1", "city1", *_EVENT_COLUMNS), "string"
    ),
    **dict.fromkeys(("job_id", "ak_event_id"), "string"),
    **dict.fromkeys(_ID_COLUMNS, "bigint"),
}
GENERATED_LIST_SCHEMA: Schema = dict.fromkeys(
    (
        *_LEADING_COLUMNS,
        "address1",
        "city1",
        "venue1",
        *_EVENT_COLUMNS,
        "ak_event_id",
        *_ID_COLUMNS,
    ),
    "string",
)


def select_audience(sources: Sources, spec: PullSpec) -> DataFrame:
    """Return the audience that ``spec`` targets, before any exclusions."""
    if spec.audience is Audience.SUPPORTERS:
        return audiences.supporters(sources, spec.voter_scores)
    if spec.audience is Audience.STUDENTS:
        return audiences.students(sources)
    if spec.constituency is None:
        raise InvalidSetting(
            f"pull {spec.name}: give a constituency or supply an audience"
        )
    return audiences.members(
        audiences.constituency(sources.constituents, spec.constituency)
    )


class Pull:
    """The stages of one pull, each computed lazily and cached.

    An operator can inspect ``shifts``, ``excluded_lists``, ``coverage`` and ``rows`` before
    calling ``publish``. Nothing is written to the store until then. To delegate approval to
    another person or program, see ``muster.plans.drafts``.

    Args:
        sources: The input tables.
        store: The store to read existing lists from and write the new list to.
        spec: The pull configuration.
        audience: Overrides the audience that ``spec`` selects, e.g. with the result of
            ``audiences.members`` or an audience maintained by a stream. It is read twice.
        allocator: Overrides the allocation strategy in ``spec``.
        earlier: Higher-priority stored lists. All their phones are excluded, even malformed ones.
        later: Lists that follow this one. They are ignored because they are about to be replaced.
    """

    def __init__(
        self,
        sources: Sources,
        store: ListStore,
        spec: PullSpec,
        *,
        audience: DataFrame | None = None,
        allocator: Allocator | None = None,
        earlier: Sequence[str] = (),
        later: Sequence[str] = (),
    ):
        if audience is not None:
            schema = (
                STUDENT_AUDIENCE_SCHEMA
                if spec.audience is Audience.STUDENTS
                else AUDIENCE_SCHEMA
            )
            audience = conform_to_schema(audience, schema, "supplied audience")
        self.sources = sources
        self.store = store
        self.spec = spec
        self._supplied = audience
        self._allocator = allocator or ALLOCATORS[spec.allocation]
        self._earlier = tuple(earlier)
        self._later = tuple(later)
        self._selection: DataFrame | None = None
        self._stored_as: str | None = None

    @property
    def layout(self) -> Schema:
        """The output schema of the list."""
        return (
            REQUESTED_LIST_SCHEMA if self.spec.request_kinds else GENERATED_LIST_SCHEMA
        )

    @cached_property
    def schools(self) -> DataFrame:
        """The mapping of sign-up events to the schools whose students they target."""
        if self.spec.schools is None:
            return shift_operators.get_school_mapping(self.sources.job_requests)
        schema = {"mobilize_id": "bigint", "school_name": "string"}
        return literal_table(self.sources.spark, schema, sorted(set(self.spec.schools)))

    @cached_property
    def shifts(self) -> DataFrame:
        """The selected shifts, one row per shift, sign-up event and request."""
        spec, radius = self.spec, self.spec.rules.radius
        catalog = shift_operators.build_shift_catalog(self.sources, spec.listed_only)
        if spec.request_kinds:
            requests = self.sources.job_requests
            selected = shift_operators.join_requests(
                catalog, requests, spec.request_kinds, radius
            )
        else:
            selected = shift_operators.with_default_request(
                catalog, radius, spec.capacity, spec.job_id
            )
        if spec.audience is Audience.STUDENTS:
            selected = selected.join(self.schools, "mobilize_id", "left_semi")
        selected = shift_operators.apply_filters(selected, spec.filters, spec.as_of)
        return materialize(selected, "shifts")

    @cached_property
    def excluded_lists(self) -> DataFrame | None:
        """One row per excluded ``table_name`` and ``reason``; None if no exclusion is configured."""
        spec = self.spec
        name_col = col("table_name")
        lists_by_reason = {}
        if spec.exclusions:
            lists_by_reason["named"] = self.store.named_lists(spec.exclusions)
        if spec.exclude_containing:
            name_matches = name_col.contains(spec.exclude_containing) & ~name_col.isin(
                spec.name, *self._later
            )
            lists_by_reason["marked"] = self.store.known_lists(name_matches)
        if spec.exclude_active:
            lists_by_reason["active"] = self._active_lists()
        dfs = [
            df.select(name_col, lit(reason).alias("reason"))
            for reason, df in lists_by_reason.items()
        ]
        return materialize(union_all(dfs), "exclusions") if dfs else None

    @cached_property
    def excluded_cells(self) -> DataFrame | None:
        """The ``table_name`` and ``cell`` of every row in the excluded lists."""
        if self.excluded_lists is None:
            return None
        return self.store.cells(self.excluded_lists)

    @cached_property
    def audience(self) -> DataFrame:
        """The eligible audience rows. Excluded phones are removed before any ranking."""
        return self._without_taken(self._askable)

    @cached_property
    def matching(self) -> MatchResult:
        """The ranked candidate shifts for each person."""
        shifts = self.shifts
        zip_pairs = self.sources.zip_pairs
        rules = self.spec.rules
        if self.spec.audience is Audience.STUDENTS:
            people = self.audience
            result = match_by_radius_or_school(
                people, shifts, self.schools, zip_pairs, rules
            )
        else:
            people = self._without_taken(
                prefilter_near_shifts(self._askable, shifts, zip_pairs)
            )
            result = match_by_radius(people, shifts, zip_pairs, rules)
        return result.stored()

    @cached_property
    def assignment(self) -> DataFrame:
        """The candidate shift assigned to each invited person."""
        candidates = self.matching.candidates
        assigned = self._allocator(candidates, self.shifts, self.spec.rules)
        if self.spec.pin:
            assigned = apply_pin(assigned, candidates, self.spec.pin)
        return materialize(assigned, "assignment")

    @cached_property
    def coverage(self) -> DataFrame:
        """Whether each shift has enough people in range, and how many were assigned."""
        rate = self.spec.rules.rate
        return coverage(self.matching.candidates, self.assignment, self.shifts, rate)

    @cached_property
    def review_sheet(self) -> DataFrame:
        """Head counts for every selected shift, even if it is full or has no candidates."""
        candidates = self.matching.candidates
        return review_sheet(
            self.shifts, candidates, self.assignment, self._worded_shifts()
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The invitations in random order, except those missing the state name a message needs."""
        person_cols = dict.fromkeys([*self.matching.name_key, "phone", "zip"])
        people = self.assignment.select(*person_cols, *SELECTION_KEY)
        hot_groups = find_hot_groups(self.assignment, SELECTION_KEY)
        messages_df = salted_join(
            people, self._worded_shifts(), SELECTION_KEY, hot=hot_groups
        )
        names_df = mark_blocked(
            self.matching.names, blocked_name_patterns(self.sources.lookups)
        )
        # Add the random sort key to the join keys so one shuffle both joins and randomizes rows.
        sort_key = xxhash64(lit(self.spec.rules.seed), "external_id")
        join_keys = ["lot", *self.matching.name_key]
        messages_df, names_df = (
            df.withColumn("lot", sort_key).repartition(*join_keys)
            for df in (messages_df, names_df)
        )
        joined = messages_df.join(names_df, join_keys).withColumnRenamed(
            "event_id", "ak_event_id"
        )
        randomized = joined.sortWithinPartitions("lot")
        invitations = messages.with_recipient_fields(randomized)
        return invitations.select(
            *(col(name).cast(dtype) for name, dtype in self.layout.items())
        )

    @cached_property
    def ledger_entries(self) -> DataFrame:
        """The latest selected shift date per job and state, including shifts with no assignments."""
        grouped = self.shifts.groupBy("job_id", col("event_state").alias("state"))
        return grouped.agg(F.max("event_date").alias("event_date"))

    def store_selection(self) -> DataFrame:
        """Write the ``selected_shifts`` report once and return it, without running matching."""
        if self._selection is None:
            report = self.store.report(self.spec.name, "selected_shifts")
            self._selection = report.write(build_shift_sheet(self.shifts))
        return self._selection

    def check(self) -> None:
        """Raise ``EmptyPull`` if an empty stage leaves nothing to publish."""
        name = self.spec.name
        if self.spec.audience is Audience.STUDENTS and self.schools.isEmpty():
            raise EmptyPull(f"pull {name}: no event is mapped to a school")
        run_concurrently(
            self.sources.spark, lambda: self.shifts, lambda: self._everyone
        )
        if not get_observed_metrics(self.shifts)["rows"]:
            raise EmptyPull(f"pull {name}: no shift was selected")
        if not get_observed_metrics(self.matching.candidates)["rows"]:
            raise EmptyPull(f"pull {name}: nobody is in range of a selected shift")

    def reports(self) -> dict[str, DataFrame]:
        """Return the reports that an operator reviews before sending, keyed by topic."""
        reports = {"coverage": self.coverage}
        if (job_ids := self.spec.filters.job_id_in) is not None:
            reports["requests"] = shift_operators.get_signup_requests(
                self.sources.job_requests, job_ids
            )
        if self.excluded_lists is not None:
            reports["excluded_lists"] = self.excluded_lists
            reports["keyless_cells"] = exclusions.keyless_cells(self.excluded_cells)
        return reports

    def store_list(self) -> DataFrame:
        """Run ``check``, write the reports and then the list, and return the stored list."""
        self.check()
        spec = self.spec
        name = self.spec.name
        reports = self.reports()
        write_tasks = [
            partial(self.store.report(name, topic).write, df)
            for topic, df in reports.items()
        ]
        list_df, *_ = run_concurrently(
            self.sources.spark, lambda: self.rows, *write_tasks
        )
        log.info("pull %s: wrote the reports %s", name, ", ".join(reports))
        self._stored_as = uuid4().hex
        return self.store.put(
            name,
            list_df,
            spec.as_of,
            self._earlier,
            self._stored_as,
            spec.exclude_active,
        )

    def record(self) -> None:
        """Record the list in the ledger so that later pulls exclude its recipients."""
        self.store.record(
            self.spec.name, self.ledger_entries, self.spec.as_of, self._stored_as
        )

    def publish(self) -> DataFrame:
        """Write the list, record it in the ledger, and return the stored list.

        The ledger is written last so that it never references a missing list.
        """
        stored_df = self.store_list()
        self.record()
        return stored_df

    def missed_lists(self) -> DataFrame:
        """Return each ``table_name`` that was recorded too late for this pull to exclude.

        If two pulls run concurrently, at least one detects the other here after publishing. A
        ``Settlement`` can then remove the shared phones from one of the lists.
        """
        active_lists = self._active_lists().select("table_name")
        if not self.spec.exclude_active:
            return active_lists.limit(0)
        return active_lists.join(self.excluded_lists, "table_name", "left_anti")

    def _active_lists(self) -> DataFrame:
        ledger = self.store.ledger().filter(~col("table_name").isin(*self._later))
        return exclusions.active_lists(
            ledger, self.shifts, self.spec.name, self.spec.as_of
        )

    @cached_property
    def _everyone(self) -> DataFrame:
        if self._supplied is not None:
            return self._supplied
        return select_audience(self.sources, self.spec)

    @cached_property
    def _askable(self) -> DataFrame:
        """The audience, with any ask cap applied (one person per phone) unless phones are shared."""
        people = self._everyone
        cap = self.spec.weekly_ask_cap
        if (self._taken or cap) and self._supplied is None:
            people = materialize(people, "audience")
        if cap and not self.spec.share_phones:
            people = exclusions.apply_ask_cap(people, self._recent_asks(), cap)
            people = materialize(people, "audience")
        return people

    @cached_property
    def _taken(self) -> list[DataFrame]:
        """DataFrames of the phones to exclude from this pull."""
        earlier_dfs = (self.store.table(name).read() for name in self._earlier)
        exclusion_dfs = [
            df.select(parse_cell_number(col("cell")).alias("phone"))
            for df in earlier_dfs
        ]
        if self.excluded_cells is not None:
            exclusion_dfs.append(
                exclusions.with_phone(self.excluded_cells).select("phone")
            )
        if (cap := self.spec.weekly_ask_cap) and self.spec.share_phones:
            exclusion_dfs.append(
                self._recent_asks().filter(col("recent_asks") >= cap).select("phone")
            )
        return exclusion_dfs

    def _without_taken(self, people: DataFrame) -> DataFrame:
        return (
            exclusions.without_phones(people, union_all(self._taken))
            if self._taken
            else people
        )

    def _worded_shifts(self) -> DataFrame:
        if self.spec.request_kinds:
            shifts_with_copy = messages.with_requested_copy(
                self.shifts, self.sources, self.spec.wording
            )
        else:
            shifts_with_copy = messages.with_generated_copy(
                self.shifts, self.sources, self.spec.wording
            )
        return messages.with_labels(shifts_with_copy, self.sources.lookups).dropna(
            subset=["state1"]
        )

    def _recent_asks(self) -> DataFrame:
        """Count asks per phone in the last week. A list both archived and stored counts once."""
        ignored_names = (self.spec.name, *self._later)
        stored_df = self.store.texts_of_week(self.spec.as_of, ignoring=ignored_names)
        archived_df = self.sources.past_lists.filter(
            ~col("table_name").isin(*ignored_names)
        )
        texts = stored_df.unionByName(archived_df.select(stored_df.columns))
        return exclusions.recent_asks(texts, self.spec.as_of)
