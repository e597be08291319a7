"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from muster.errors import SchemaMismatch

Schema = Mapping[str, str]

# An audience supplied by an outreach team.
MEMBERS: Schema = {
    "external_id": "string",
    "firstname": "string",
    "lastname": "string",
    "phone": "bigint",
    "zip": "string",
    "state": "string",
}

# The canonical audience schema: one row per person, phone, address and name spelling.
AUDIENCE_SCHEMA: Schema = {
    "external_id": "string",
    "first_name": "string",
    "last_name": "string",
    "phone": "bigint",
    "zip": "string",
    "state": "string",
}
STUDENT_AUDIENCE_SCHEMA: Schema = {**AUDIENCE_SCHEMA, "institution_name": "string"}

# The columns of an archived list that are sent to the texting tool.
LIST_ROWS_SCHEMA: Schema = {
    "table_name": "string",
    "external_id": "string",
    "firstname": "string",
    "lastname": "string",
    "cell": "string",
    "zip": "string",
    "ak_event_id": "bigint",
    "event_date": "date",
    "city1": "string",
    "venue1": "string",
    "address1": "string",
    "event_title1": "string",
    "combo_meal1": "string",
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "shifts": {
        "id": "bigint",
        "campaign_id": "bigint",
        "title": "string",
        "city": "string",
        "zip": "string",
        "state": "string",
        "address1": "string",
        "venue": "string",
        "starts_at": "timestamp_ntz",
        "status": "string",
        "is_approved": "boolean",
        "is_private": "boolean",
        "max_attendees": "int",
        "attendee_count": "int",
    },
    "shift_links": {
        "ak_event_id": "bigint",
        "mobilize_id": "bigint",
        "mobilize_timeslot_id": "bigint",
        "van_event_van_id": "bigint",
        "van_timeslot_id": "bigint",
    },
    "job_requests": {
        "request_id": "bigint",
        "job_id": "bigint",
        "kind": "string",
        "priority": "int",
        "mobilize_id": "bigint",
        "ak_event_id": "bigint",
        "distance": "int",
        "capacity": "int",
        "earliest": "date",
        "latest": "date",
        "ak_title": "string",
        "combo": "string",
        "event1_link": "string",
        "mobilize_timeslot_id": "bigint",
        "van_event_van_id": "bigint",
        "van_timeslot_id": "bigint",
        "school_name": "string",
        "notes": "string",
    },
    "lookups": {"id": "bigint", "kind": "string", "code": "string", "label": "string"},
    "accounts": {
        "id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "zip": "string",
        "state": "string",
        "created_at": "timestamp_ntz",
    },
    "contacts": {
        "contact_id": "bigint",
        "actionkit_id": "bigint",
        "person_id": "bigint",
        "support_int": "int",
        "unique_id_flag": "boolean",
        "contact_first_name": "string",
        "contact_last_name": "string",
        "voter_zip": "string",
        "voter_state": "string",
        "jsonid": "string",
        "channel": "string",
        "contacted_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    "phones": {
        "phone": "bigint",
        "actionkit_id": "bigint",
        "person_id": "bigint",
        "cell_rank_for_person": "int",
    },
    "constituents": {"constituency": "string", **MEMBERS},
    "students": {
        "student_hash": "string",
        "user_id": "bigint",
        "origin": "string",
        "first_name": "string",
        "last_name": "string",
        "phone1": "bigint",
        "phone2": "bigint",
        "phone": "string",
        "zip": "string",
        "state": "string",
        "institution_name": "string",
    },
    "pledge_cards": {
        "card_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "phone": "bigint",
        "zip": "string",
    },
    "zip_pairs": {"zip_1": "string", "zip_2": "string", "distance": "double"},
    "past_lists": {
        **LIST_ROWS_SCHEMA,
        "texted_at": "timestamp_ntz",
        "accepted": "boolean",
    },
    "ledger": {
        "job_id": "bigint",
        "table_name": "string",
        "state": "string",
        "created_at": "timestamp_ntz",
        "event_date": "date",
    },
}

# Alternative source types accepted for each declared type.
_COMPATIBLE_TYPES = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "timestamp_ntz": ("timestamp",),
}


def to_ddl(schema: Schema) -> str:
    """Convert ``schema`` to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def check_schema(df: DataFrame, schema: Schema, label: str) -> None:
    """Raise ``SchemaMismatch`` listing any columns that are missing or have the wrong type."""
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = []
    for name, dtype in schema.items():
        if name not in actual_types:
            errors.append(f"column {name} ({dtype}) is missing")
        elif actual_types[name] not in (dtype, *_COMPATIBLE_TYPES.get(dtype, ())):
            errors.append(f"column {name} is {actual_types[name]}, expected {dtype}")
    if errors:
        raise SchemaMismatch(f"{label}: {'; '.join(errors)}")


def conform_to_schema(df: DataFrame, schema: Schema, label: str) -> DataFrame:
    """Validate ``df``, then select the declared columns and cast them to the declared types."""
    check_schema(df, schema, label)
    return df.select(
        *(col(name).cast(dtype).alias(name) for name, dtype in schema.items())
    )
