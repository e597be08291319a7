"""Registry of streaming jobs by name."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from muster.errors import InvalidSetting
from muster.sources.tables import Sources
from muster.streaming import audience, contacts, texts
from muster.streaming.job import StreamJob

# Maps each job to the tables that it reads as streams.
STREAM_INPUTS = {
    "contact_ingest": ("contacts",),
    "latest_support": ("contacts",),
    "daily_contacts": ("contacts",),
    "supporter_audience": ("contacts",),
    "new_account_invites": ("accounts",),
    "suppression_table": ("past_lists",),
    "ask_cap_alerts": ("past_lists",),
    "text_followups": ("past_lists", "contacts"),
}


def build_stream_job(
    name: str,
    read_stream: Callable[[str], DataFrame],
    sources: Sources,
    path: str,
    as_of: datetime,
) -> StreamJob:
    """Build the streaming job ``name`` at ``path``.

    ``read_stream`` opens a table as a stream, and ``sources`` provides the static tables.
    Invitations use a snapshot of the shifts and phones from the first run with this ``as_of``.
    """
    match name:
        case "contact_ingest":
            return contacts.ingest_contacts(read_stream("contacts"), path)
        case "latest_support":
            return contacts.track_latest_support(read_stream("contacts"), path)
        case "daily_contacts":
            return contacts.count_daily_contacts(read_stream("contacts"), path)
        case "supporter_audience":
            return audience.maintain_audience(read_stream("contacts"), sources, path)
        case "new_account_invites":
            accounts = read_stream("accounts")
            return audience.invite_new_accounts(
                accounts, sources, path, edition=as_of.isoformat()
            )
        case "suppression_table":
            return texts.maintain_suppression(
                read_stream("past_lists"), sources.ledger, path, as_of
            )
        case "ask_cap_alerts":
            return texts.alert_on_ask_cap(read_stream("past_lists"), path)
        case "text_followups":
            return texts.track_follow_ups(
                read_stream("past_lists"), read_stream("contacts"), path
            )
    raise InvalidSetting(f"unknown stream {name!r}; known: {', '.join(STREAM_INPUTS)}")
