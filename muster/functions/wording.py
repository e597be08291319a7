"""Column expressions that build the parts of a text message."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring, translate, when

from muster.functions.text import title_case

DEFAULT_GREETING = "friend"

# Placeholders that the event tools write to the venue field when the host omits the venue, hides
# it or has not chosen one yet.
UNNAMED_VENUE = "Unnamed venue"
PRIVATE_VENUE = "Private venue"
UNDECIDED_VENUE = "TBD"


def greeting_name(first_name: Column, is_blocked: Column, max_length: int) -> Column:
    """Truncate and title-case the first name; use the default greeting if it is null or blocked."""
    use_default = first_name.isNull() | is_blocked
    name = title_case(substring(first_name, 1, max_length))
    return when(use_default, DEFAULT_GREETING).otherwise(name)


def category_label(title: Column) -> Column:
    """Format a category title for display: ``phone-bank`` becomes ``Phone Bank``."""
    return title_case(translate(title, "-", " "))


def meeting_sentence(
    venue: Column, address: Column, display_name: Column | None = None
) -> Column:
    """Where to meet. Null for a private venue or when a part is missing.

    ``venue`` decides which sentence is used, and ``shown_as`` is how it is spelled there.
    """
    venue_and_address = concat(
        venue if display_name is None else display_name, lit(" at "), address
    )
    location = when(venue == UNNAMED_VENUE, address).when(
        venue != PRIVATE_VENUE, venue_and_address
    )
    return concat(lit("We'll meet at "), location, lit("."))


def event_link(mobilize_id: Column) -> Column:
    """Build the URL path of a sign-up event's page, which lists all of its shifts."""
    return concat(lit("/event/mobilize/"), mobilize_id.cast("string"))


def shift_link(category_name: Column, event_id: Column) -> Column:
    """Build the URL path of a single shift's page."""
    return concat(lit("/event/"), category_name, lit("/"), event_id.cast("string"))
