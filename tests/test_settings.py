"""Tests that settings are coerced and validated before any data is read."""

from datetime import date
from decimal import Decimal

import pytest

from muster import InvalidSetting, PullSpec, ShiftFilters, StatewideSpec
from tests.support import NOW

MINIMAL_SETTINGS = {"name": "list", "as_of": "2020-02-24 12:00"}
STATEWIDE_SETTINGS = {
    **MINIMAL_SETTINGS,
    **{"states": "BR", "link": "/go", "day": "Tuesday", "time": "7:00 AM"},
    **{"job_id": 1, "event_date": 20200303},
}


def test_settings_are_coerced_to_canonical_types():
    filters = {
        "date_abs": [20200219, "2020-02-25"],
        "job_id_in": "538",
        "state_in": "BR",
    }
    spec = PullSpec.of(
        {
            **MINIMAL_SETTINGS,
            "filters": filters,
            "rules": {"rate": 0.07},
            "voter_scores": 1,
        }
    )
    assert spec.filters == ShiftFilters(
        date_abs=(date(2020, 2, 19), date(2020, 2, 25)),
        job_id_in=(538,),
        state_in=("BR",),
    )
    assert (spec.as_of, spec.rules.rate, spec.voter_scores) == (
        NOW,
        Decimal("0.07"),
        (1,),
    )


@pytest.mark.parametrize(
    "mistake, named",
    [
        ({"radius": 5}, "radius"),
        ({"name": "../other"}, "name"),
        ({"as_of": "2020-02-24T12:00+01:00"}, "time zone"),
        ({"variant": "mystery"}, "variant"),
        ({"allocation": "lottery"}, "allocation"),
        ({"filters": {"state": "BR"}}, "unknown"),
        ({"filters": {"date_abs": [20200230, 20200301]}}, "date_abs"),
        ({"filters": {"date_range": [7, 1]}}, "date_range"),
        ({"filters": {"mob_id_in": [1.5]}}, "mob_id_in"),
        ({"rules": {"radius": -1}}, "radius"),
        ({"rules": {"radius": None}}, "radius"),
        ({"rules": {"rate": 0}}, "rate"),
        ({"rules": {"rate": float("nan")}}, "rate"),
        ({"voter_scores": [1, 6]}, "voter_scores"),
        ({"exclusions": [""]}, "exclusions"),
        ({"exclusions": ["list"]}, "itself"),
        ({"listed_only": "no"}, "listed_only"),
        ({"capacity": 5}, "requests"),
        ({"variant": "adhoc"}, "job_id"),
        ({"variant": "adhoc", "job_id": 1, "filters": {"job_id_in": 1}}, "no requests"),
        ({"constituency": "nurses"}, "constituency"),
        ({"schools": [[1, "Oak U"]]}, "schools"),
    ],
)
def test_invalid_setting_raises_descriptive_error(mistake, named):
    with pytest.raises(InvalidSetting, match=named):
        PullSpec.of({**MINIMAL_SETTINGS, **mistake})


@pytest.mark.parametrize("field", STATEWIDE_SETTINGS)
def test_statewide_spec_requires_every_field(field):
    StatewideSpec.of(STATEWIDE_SETTINGS)
    with pytest.raises(InvalidSetting, match=field):
        StatewideSpec.of(
            {name: value for name, value in STATEWIDE_SETTINGS.items() if name != field}
        )
    with pytest.raises(InvalidSetting, match=field):
        StatewideSpec.of({**STATEWIDE_SETTINGS, field: None})
