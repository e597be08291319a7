"""Default campaign settings and the stages of the main pull that are shared across jobs."""

from __future__ import annotations

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from muster.operators import exclusions
from muster.operators.allocation import first_fit
from muster.operators.audiences import supporters
from muster.operators.matching import MatchResult, match_by_radius
from muster.operators.shifts import (
    BULK,
    SIGNUP,
    apply_filters,
    pasted_event_ids,
    build_shift_catalog,
    compute_shift_quotas,
    join_requests,
)
from muster.session import run_concurrently
from muster.settings import Rules, ShiftFilters
from muster.sources.tables import Sources
from muster.storage.scratch import materialize, new_scratch_path

NOW = datetime(2020, 2, 24, 12)
RULES = Rules()
FOCUS_STATES = ("BR", "CL")
MEMBER_CONSTITUENCY = "union_members"

# Name and date range of the weekly field list.
WEEKLY_LIST = f"t{NOW:%Y%m%d}_field_week"
COMING_WEEK = ShiftFilters(date_abs=(date(2020, 2, 25), date(2020, 3, 2)))
# Lists whose name contains this marker are manually uploaded do-not-text lists.
EXCLUSION_MARK = "EXCLUSION"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output``, defaulting to a new scratch path."""
    return output or new_scratch_path(spark, "output")


class Campaign:
    """Source tables and stages of the main pull, which matches supporters to sign-up requests."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.sources = Sources.from_folder(spark, data_dir)

    @cached_property
    def catalog(self) -> DataFrame:
        """The eligible shifts."""
        return build_shift_catalog(self.sources)

    @cached_property
    def requested(self) -> DataFrame:
        """Eligible shifts joined to sign-up and bulk requests."""
        return join_requests(
            self.catalog, self.sources.job_requests, (SIGNUP, BULK), RULES.radius
        )

    @cached_property
    def shifts(self) -> DataFrame:
        """Eligible shifts joined to sign-up requests."""
        return join_requests(
            self.catalog, self.sources.job_requests, (SIGNUP,), RULES.radius
        )

    @cached_property
    def stored_shifts(self) -> DataFrame:
        """``shifts``, materialized once for jobs that read them several times."""
        return materialize(self.shifts, "shifts")

    @cached_property
    def weekly_shifts(self) -> DataFrame:
        """``shifts`` filtered to the weekly list's date range."""
        return apply_filters(self.shifts, COMING_WEEK, NOW)

    @cached_property
    def quotas(self) -> DataFrame:
        """The text quota for each shift in ``shifts``."""
        return compute_shift_quotas(self.stored_shifts, RULES.rate)

    @cached_property
    def pasted_ids(self) -> DataFrame:
        """Sign-up event IDs extracted from links in organizers' notes."""
        return pasted_event_ids(self.sources.job_requests, "notes")

    @cached_property
    def audience(self) -> DataFrame:
        """All supporters."""
        return supporters(self.sources)

    @cached_property
    def active_lists(self) -> DataFrame:
        """Lists to exclude from the weekly list because their events are still upcoming."""
        return exclusions.active_lists(
            self.sources.ledger, self.weekly_shifts, WEEKLY_LIST, NOW
        )

    @cached_property
    def excluded_rows(self) -> DataFrame:
        """The union of rows from ``active_lists`` and the do-not-text lists."""
        is_opt_out = col("table_name").contains(EXCLUSION_MARK)
        past_lists = self.sources.past_lists.select("table_name", "cell")
        active_rows = exclusions.filter_list_rows(
            past_lists.filter(~is_opt_out), self.active_lists
        )
        return active_rows.unionByName(past_lists.filter(is_opt_out))

    def matching(
        self,
        nearest_only: bool = False,
        audience: DataFrame | None = None,
        shifts: DataFrame | None = None,
        rules: Rules = RULES,
    ) -> MatchResult:
        """Match an audience to shifts by radius, defaulting to the main pull's inputs and rules."""
        people, selected_shifts, zip_pairs = run_concurrently(
            self.sources.spark,
            lambda: self.audience if audience is None else audience,
            lambda: self.stored_shifts if shifts is None else shifts,
            lambda: self.sources.zip_pairs,
        )
        return match_by_radius(people, selected_shifts, zip_pairs, rules, nearest_only)

    def candidates(self, **overrides) -> DataFrame:
        """Return the materialized candidates, passing ``overrides`` to ``matching``."""
        return self.matching(**overrides).stored().candidates

    def assignment(self, rules: Rules = RULES, **overrides) -> DataFrame:
        """Return the first-fit assignment, passing ``rules`` and ``overrides`` to ``matching``."""
        return first_fit(
            self.candidates(nearest_only=True, rules=rules, **overrides), rules
        )
