"""Muster uses Spark to match supporters to nearby events for text message outreach."""

from muster.errors import (
    EmptyPull,
    InvalidSetting,
    ListReplaced,
    MusterError,
    NotPublished,
    SchemaMismatch,
    WriteConflict,
)
from muster.plans.cascade import run_cascade
from muster.plans.drafts import Draft, approve, prepare
from muster.plans.pull import Pull
from muster.plans.schedule import run_schedule
from muster.plans.settlements import Settlement
from muster.plans.spec import PullSpec, ScheduleSpec, StatewideSpec
from muster.plans.statewide import publish_statewide
from muster.plans.uploads import (
    ExportSpec,
    export_list,
    outdated_exports,
    refresh_exports,
)
from muster.plans.withdrawals import withdraw_from_store
from muster.session import build_session
from muster.settings import Pin, Rules, ShiftFilters, Wording
from muster.sources.tables import Sources
from muster.storage.lists import ListStore
from muster.storage.scratch import release_scratch

__all__ = [
    "Draft",
    "EmptyPull",
    "ExportSpec",
    "InvalidSetting",
    "ListReplaced",
    "ListStore",
    "MusterError",
    "NotPublished",
    "Pin",
    "Pull",
    "PullSpec",
    "Rules",
    "ScheduleSpec",
    "SchemaMismatch",
    "Settlement",
    "ShiftFilters",
    "Sources",
    "StatewideSpec",
    "Wording",
    "WriteConflict",
    "approve",
    "build_session",
    "export_list",
    "outdated_exports",
    "prepare",
    "publish_statewide",
    "refresh_exports",
    "release_scratch",
    "run_cascade",
    "run_schedule",
    "withdraw_from_store",
]
