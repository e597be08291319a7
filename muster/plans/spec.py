"""Operator-supplied configuration for list pulls."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from enum import Enum, auto
from itertools import pairwise
from typing import Any, NamedTuple

from muster import settings
from muster.errors import InvalidSetting
from muster.functions.support import SCORES, SUPPORTIVE_SCORES
from muster.operators.exclusions import MAX_WEEKLY_ASKS
from muster.operators.shifts import BULK, SIGNUP
from muster.plans.allocators import ALLOCATORS
from muster.settings import Pin, Rules, Settings, ShiftFilters, Wording


class Audience(Enum):
    """The type of audience that a pull targets."""

    SUPPORTERS = auto()
    MEMBERS = auto()
    STUDENTS = auto()


class Variant(NamedTuple):
    """An audience and the request kinds that select shifts. With no kinds, only filters apply."""

    audience: Audience
    request_kinds: tuple[str, ...] = ()


VARIANTS = {
    "requested": Variant(Audience.SUPPORTERS, (SIGNUP,)),
    "bulk": Variant(Audience.SUPPORTERS, (BULK,)),
    "merged": Variant(Audience.SUPPORTERS, (SIGNUP, BULK)),
    "constituency": Variant(Audience.MEMBERS, (SIGNUP,)),
    "bulk_constituency": Variant(Audience.MEMBERS, (BULK,)),
    "merged_constituency": Variant(Audience.MEMBERS, (SIGNUP, BULK)),
    "adhoc": Variant(Audience.SUPPORTERS),
    "students": Variant(Audience.STUDENTS),
}

_scores = settings.collection_of(settings.whole(min(SCORES), max(SCORES)))
_parse_bool = settings.instance_of(bool)


def _parse_school(pair) -> tuple[int, str]:
    mobilize_id, school_name = pair
    return settings.whole()(mobilize_id), settings.text(school_name)


@dataclass(frozen=True)
class PullSpec(Settings):
    """Configuration for a pull that invites people to shifts.

    Attributes:
        name: The list to publish. Overwrites any existing list with that name.
        as_of: The wall-clock time of the pull.
        variant: One of ``VARIANTS``.
        filters: Filters applied to the shifts.
        rules: Radius, acceptance rate and other matching rules.
        allocation: ``first_fit``, or ``strict`` or ``max_fill`` for hard quotas.
        voter_scores: The support scores that qualify a voter who has no account.
        exclusions: Lists whose phones must not be texted. Each must exist.
        exclude_containing: Also exclude every list whose name contains this substring.
        exclude_active: Also exclude lists with upcoming events in the same states.
        weekly_ask_cap: Deduplicate by phone and exclude phones with at least this many asks in
            the last week, counting both archived and stored lists.
        share_phones: With an ask cap, keep everyone who shares a phone and count them as one ask.
        listed_only: Select only active, approved and public shifts.
        wording: Constant message fields and other overrides of the default text.
        pin: A shift that is assigned its nearest people regardless of quotas.
        constituency: The rows of ``constituents`` to invite, for member variants.
        job_id: The job to record, for variants without requests.
        capacity: The capacity applied to every shift, for variants without requests.
        schools: (sign-up event, school) pairs that override the mapping in the requests.
    """

    name: str
    as_of: datetime
    variant: str = "requested"
    filters: ShiftFilters = ShiftFilters()
    rules: Rules = Rules()
    allocation: str = "first_fit"
    voter_scores: tuple[int, ...] = SUPPORTIVE_SCORES
    exclusions: tuple[str, ...] = ()
    exclude_containing: str | None = None
    exclude_active: bool = True
    weekly_ask_cap: int | None = None
    share_phones: bool = False
    listed_only: bool = True
    wording: Wording = Wording()
    pin: Pin | None = None
    constituency: str | None = None
    job_id: int | None = None
    capacity: int | None = None
    schools: tuple[tuple[int, str], ...] | None = None

    def __post_init__(self):
        self._parse(
            name=settings.list_name,
            as_of=settings.moment,
            variant=settings.one_of(VARIANTS),
            filters=ShiftFilters.of,
            rules=Rules.of,
            allocation=settings.one_of(ALLOCATORS),
            voter_scores=_scores,
            exclusions=settings.collection_of(settings.text),
            exclude_containing=settings.text,
            exclude_active=_parse_bool,
            weekly_ask_cap=settings.whole(1),
            share_phones=_parse_bool,
            listed_only=_parse_bool,
            wording=Wording.of,
            pin=Pin.of,
            constituency=settings.text,
            job_id=settings.whole(),
            capacity=settings.amount,
            schools=settings.collection_of(_parse_school),
        )
        if error := self._contradiction():
            raise InvalidSetting(f"pull {self.name} ({self.variant}): {error}")

    @property
    def audience(self) -> Audience:
        """The audience that the variant targets."""
        return VARIANTS[self.variant].audience

    @property
    def request_kinds(self) -> tuple[str, ...]:
        """The request kinds that select the variant's shifts, if any."""
        return VARIANTS[self.variant].request_kinds

    def _contradiction(self) -> str | None:
        if self.request_kinds and (
            self.job_id is not None or self.capacity is not None
        ):
            return "job and capacity come from the requests; select jobs with job_id_in"
        if not self.request_kinds and self.job_id is None:
            return "give the job_id to record it under"
        if not self.request_kinds and self.filters.needs_requests:
            return "it has no requests to filter"
        if self.constituency is not None and self.audience is not Audience.MEMBERS:
            return "it takes no constituency"
        if self.schools is not None and self.audience is not Audience.STUDENTS:
            return "it takes no schools"
        if self.name in self.exclusions:
            return "a list cannot exclude itself"
        return None


@dataclass(frozen=True)
class ScheduleSpec(Settings):
    """Configuration for a recurring pull, where each run targets the shifts of one upcoming day.

    Attributes:
        label: Each day's list is named ``t<yyyymmdd>_<label>``.
        pull_times: The wall-clock times of the pulls, in ascending order and on distinct days.
        days_ahead: The number of days between a pull and the shifts that it fills.
        ask_cap: Exclude phones with at least this many asks in the last week.
        pull: Additional ``PullSpec`` fields shared by all runs.
    """

    label: str
    pull_times: tuple[datetime, ...]
    days_ahead: int = 2
    ask_cap: int = MAX_WEEKLY_ASKS
    pull: Mapping[str, Any] | None = None

    def __post_init__(self):
        self._parse(
            label=settings.list_name,
            pull_times=settings.collection_of(settings.moment),
            days_ahead=settings.whole(0, 365),
            ask_cap=settings.whole(1),
            pull=settings.instance_of(Mapping),
        )
        days = [pull_time.date() for pull_time in self.pull_times]
        if not days or any(
            prev_day >= next_day for prev_day, next_day in pairwise(days)
        ):
            raise InvalidSetting(
                f"schedule {self.label}: give pull times on rising days"
            )
        self.pulls()

    def pulls(self) -> list[PullSpec]:
        """Return each day's ``PullSpec`` in chronological order."""
        return [self._pull_at(pull_time) for pull_time in self.pull_times]

    def _pull_at(self, pull_time: datetime) -> PullSpec:
        shared_fields = self.pull or {}
        name = f"t{pull_time:%Y%m%d}_{self.label}"
        reserved_fields = {
            "name": name,
            "as_of": pull_time,
            "weekly_ask_cap": self.ask_cap,
        }
        spec = PullSpec.of({"share_phones": True, **shared_fields, **reserved_fields})
        if reserved_fields.keys() & shared_fields.keys() or spec.filters.date_abs:
            raise InvalidSetting(
                f"a schedule sets {', '.join(reserved_fields)} and date_abs itself"
            )
        shift_date = pull_time.date() + timedelta(self.days_ahead)
        return replace(
            spec, filters=replace(spec.filters, date_abs=(shift_date, shift_date))
        )


@dataclass(frozen=True)
class StatewideSpec(Settings):
    """Configuration for sending the same message to everyone in the given states.

    Attributes:
        name: The list to publish. Overwrites any existing list with that name.
        as_of: The wall-clock time of the pull.
        states: The recipients' home state codes.
        link: The link in the message.
        day: The day, as displayed in the message.
        time: The time, as displayed in the message.
        job_id: The job to record.
        event_date: The date on which the list stops excluding its recipients from other pulls.
        voter_scores: The support scores that qualify a voter who has no account.
        constituency: The rows of ``constituents`` to text instead of the supporters.
    """

    name: str
    as_of: datetime
    states: tuple[str, ...]
    link: str
    day: str
    time: str
    job_id: int
    event_date: date
    voter_scores: tuple[int, ...] = SUPPORTIVE_SCORES
    constituency: str | None = None

    def __post_init__(self):
        self._parse(
            name=settings.list_name,
            as_of=settings.moment,
            states=settings.collection_of(settings.text),
            link=settings.text,
            day=settings.text,
            time=settings.text,
            job_id=settings.whole(),
            event_date=settings.calendar_day,
            voter_scores=_scores,
            constituency=settings.text,
        )
        if not self.states:
            raise InvalidSetting(f"pull {self.name}: give at least one state")
