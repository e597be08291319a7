"""Validated settings for shift selection, allocation and message wording.

Each class accepts loosely typed input from JSON files or a notebook (lists, date strings,
a single id instead of a list), normalizes it, and rejects invalid values.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import MISSING, dataclass, fields
from datetime import date, datetime
from decimal import Decimal
from typing import Any, Self

from pyspark.sql import Column, DataFrame

from muster.errors import InvalidSetting
from muster.functions.text import squeeze_spaces

Parser = Callable[[Any], Any]

DEFAULT_RADIUS = 20
DEFAULT_SEED = 42
ASSUMED_RATE = Decimal("0.01")
PIN_LIMIT = 999
_MAX_INT = 2**31 - 1


class Settings:
    """Base class for the frozen settings dataclasses."""

    @classmethod
    def of(cls, values: Self | Mapping[str, Any]) -> Self:
        """Build settings from a mapping, rejecting unknown keys and missing required keys."""
        if isinstance(values, cls):
            return values
        if not isinstance(values, Mapping):
            raise InvalidSetting(
                f"{cls.__name__} needs names with values, not {values!r}"
            )
        known = {field.name: field.default is MISSING for field in fields(cls)}
        if unknown := sorted(set(values) - set(known)):
            raise InvalidSetting(
                f"{cls.__name__}: unknown {unknown}; known: {', '.join(known)}"
            )
        if missing := [
            name for name, required in known.items() if required and name not in values
        ]:
            raise InvalidSetting(f"{cls.__name__}: missing {missing}")
        return cls(**values)

    def _parse(self, **parsers: Parser) -> None:
        """Validate and normalize fields in place. Only fields that default to None may be None."""
        optional_fields = {
            field.name for field in fields(self) if field.default is None
        }
        for name, parse in parsers.items():
            value = getattr(self, name)
            if value is None and name in optional_fields:
                continue
            try:
                object.__setattr__(self, name, parse(value))
            except (ArithmeticError, TypeError, ValueError) as error:
                raise InvalidSetting(f"invalid {name} {value!r}: {error}") from None


def whole(min_value: int = -(2**63), max_value: int = 2**63 - 1) -> Parser:
    """Return a parser for integers or integer strings within inclusive bounds."""

    def parse(value: Any) -> int:
        if not re.fullmatch(r"-?[0-9]+", str(value)):
            raise ValueError("not a whole number")
        if not min_value <= int(value) <= max_value:
            raise ValueError(f"not from {min_value} to {max_value}")
        return int(value)

    return parse


def instance_of(expected_type: type) -> Parser:
    """Return a parser that only checks the value's type."""

    def parse(value: Any) -> Any:
        if not isinstance(value, expected_type):
            raise TypeError(f"not a {expected_type.__name__}")
        return value

    return parse


def one_of(choices: Iterable[str]) -> Parser:
    """Return a parser that accepts only the given ``choices``."""

    def parse(value: Any) -> str:
        if value not in choices:
            raise ValueError(f"choose from {', '.join(choices)}")
        return value

    return parse


def collection_of(item_parser: Parser) -> Parser:
    """Return a parser that converts a collection or a single item to a tuple."""

    def parse(value: Any) -> tuple:
        is_scalar = isinstance(value, str) or not isinstance(value, Iterable)
        return tuple(map(item_parser, [value] if is_scalar else value))

    return parse


def range_of(bound_parser: Parser) -> Parser:
    """Return a parser for a range given as its lower and upper bounds."""

    def parse(value: Any) -> tuple:
        bounds = collection_of(bound_parser)(value)
        if len(bounds) != 2 or bounds[0] > bounds[1]:
            raise ValueError("give a first and a last value, in that order")
        return bounds

    return parse


def text(value: Any) -> str:
    """Parse a non-empty string."""
    if not instance_of(str)(value):
        raise ValueError("must not be empty")
    return value


def calendar_day(value: Any) -> date:
    """Parse a date object or a value such as 20200219, '20200219' or '2020-02-19'."""
    return date.fromisoformat(str(value))


def moment(value: Any) -> datetime:
    """Parse a timezone-naive datetime or ISO 8601 string."""
    parsed = datetime.fromisoformat(str(value))
    if parsed.tzinfo:
        raise ValueError("shifts are in wall-clock time, so give no time zone")
    return parsed


def list_name(value: Any) -> str:
    """Parse the name of a new list, which is also used as its folder name."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]{0,199}", text(value)):
        raise ValueError(
            "use letters, digits, '_', '.' and '-', starting with a letter or digit"
        )
    return value


def acceptance_rate(value: Any) -> Decimal:
    """Parse a rate in the range (0, 1] with at most six decimal places."""
    rate = Decimal(str(value))
    if not 0 < rate <= 1 or rate != rate.quantize(Decimal("0.000001")):
        raise ValueError("must be above 0 and at most 1, with at most six decimals")
    return rate


amount = whole(0, _MAX_INT)


def _ids_or_table(value: Any) -> tuple[int, ...] | DataFrame:
    if not isinstance(value, DataFrame):
        return collection_of(whole())(value)
    if len(value.columns) != 1:
        raise ValueError("a table of ids must have exactly one column")
    return value


@dataclass(frozen=True)
class ShiftFilters(Settings):
    """Filters that select the shifts for a pull. A shift must match every filter that is set.

    Attributes:
        date_range: Minimum and maximum days from the pull time to the shift start, inclusive.
        date_abs: First and last start date, inclusive.
        campaign_id_in: Category ids.
        campaign_name: Category name.
        state_in: State codes to include. A shift with a null state fails all three state filters.
        state_not_in: State codes to exclude.
        state_eq: A single state code.
        ak_id_in: Shift ids, as values or as a one-column DataFrame.
        mob_id_in: Sign-up event ids, as values or as a one-column DataFrame.
        job_id_in: Ids of the jobs whose requests are included.
        req_id_in: Request ids to include, as values or as a one-column DataFrame.
        priority_in: Request priorities to include.
        priority_not_in: Request priorities to exclude. Requests with a null priority are kept.
    """

    date_range: tuple[int, int] | None = None
    date_abs: tuple[date, date] | None = None
    campaign_id_in: tuple[int, ...] | None = None
    campaign_name: str | None = None
    state_in: tuple[str, ...] | None = None
    state_not_in: tuple[str, ...] | None = None
    state_eq: str | None = None
    ak_id_in: tuple[int, ...] | DataFrame | None = None
    mob_id_in: tuple[int, ...] | DataFrame | None = None
    job_id_in: tuple[int, ...] | None = None
    req_id_in: tuple[int, ...] | DataFrame | None = None
    priority_in: tuple[int, ...] | None = None
    priority_not_in: tuple[int, ...] | None = None

    def __post_init__(self):
        self._parse(
            date_range=range_of(whole(-36_500, 36_500)),
            date_abs=range_of(calendar_day),
            campaign_id_in=collection_of(whole()),
            campaign_name=text,
            state_in=collection_of(text),
            state_not_in=collection_of(text),
            state_eq=text,
            ak_id_in=_ids_or_table,
            mob_id_in=_ids_or_table,
            job_id_in=collection_of(whole()),
            req_id_in=_ids_or_table,
            priority_in=collection_of(whole()),
            priority_not_in=collection_of(whole()),
        )

    @property
    def needs_requests(self) -> bool:
        """Whether any filter applies to requests rather than shifts."""
        request_filters = (
            self.job_id_in,
            self.req_id_in,
            self.priority_in,
            self.priority_not_in,
        )
        return any(value is not None for value in request_filters)


@dataclass(frozen=True)
class Rules(Settings):
    """Rules for matching and assigning people to shifts.

    Attributes:
        radius: Maximum travel distance in miles, unless a request overrides it.
        rate: Assumed fraction of texts that lead to a sign-up.
        depth: Number of nearest events considered per person.
        seed: Random seed for choosing among an event's shifts and ordering the list.
        same_state: Whether to assign people only to shifts in their own state.
    """

    radius: int = DEFAULT_RADIUS
    rate: Decimal = ASSUMED_RATE
    depth: int = 5
    seed: int = DEFAULT_SEED
    same_state: bool = False

    def __post_init__(self):
        self._parse(
            radius=amount,
            rate=acceptance_rate,
            depth=whole(1, 100),
            seed=whole(),
            same_state=instance_of(bool),
        )


@dataclass(frozen=True)
class Pin(Settings):
    """A must-fill shift that has priority over all other events for its nearest candidates.

    Attributes:
        event_id: Id of the pinned shift. Defaults to the shift with the most candidates.
        limit: Maximum number of nearest candidates assigned to the shift.
        nearest_only: Invite only people whose nearest event is this one, and skip everyone else.
            The default shift is then chosen among those nearest to at least one person.
    """

    event_id: int | None = None
    limit: int = PIN_LIMIT
    nearest_only: bool = False

    def __post_init__(self):
        self._parse(event_id=whole(), limit=amount, nearest_only=instance_of(bool))


@dataclass(frozen=True)
class Wording(Settings):
    """Overrides for the default message text.

    Attributes:
        venue: Venue override for all messages. Generated sentences still use the shift's venue.
        title: Event title override for all messages.
        sentence: Meeting sentence override for all messages.
        link_to_shift: Link to the individual shift instead of its sign-up event.
        curated_job_id: When no requests are used, restrict hand-written copy to this job.
        own_job_copy: Override a request's text with the hand-written copy from its own job.
        clean_venue: Function that cleans host-entered venue text for generated messages.
    """

    venue: str | None = None
    title: str | None = None
    sentence: str | None = None
    link_to_shift: bool = False
    curated_job_id: int | None = None
    own_job_copy: bool = False
    clean_venue: Callable[[Column], Column] = squeeze_spaces

    def __post_init__(self):
        self._parse(
            venue=instance_of(str),
            title=instance_of(str),
            sentence=instance_of(str),
            link_to_shift=instance_of(bool),
            curated_job_id=whole(),
            own_job_copy=instance_of(bool),
            clean_venue=instance_of(Callable),
        )
