"""Streaming jobs that maintain the supporter audience and invitations for new accounts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, getbit, when

from muster.functions import ids
from muster.functions.capacity import is_open
from muster.functions.clock import hours_interval
from muster.functions.support import SUPPORTIVE_SCORES
from muster.operators import audiences
from muster.operators.matching import select_nearest_open_shift, join_zips_in_radius
from muster.operators.shifts import build_shift_catalog
from muster.operators.skew import first_per_group, number_rows, salted_join
from muster.session import run_concurrently
from muster.settings import DEFAULT_RADIUS
from muster.sources.schemas import AUDIENCE_SCHEMA
from muster.sources.tables import Sources
from muster.storage.changelog import DELETED_COLUMN, ChangeLog
from muster.storage.scratch import materialize, passing_tables
from muster.storage.sliced import StaticLookupTable
from muster.streaming.job import StagingFolder, StreamJob, foreach_update_batch

# A new account is offered shifts that start within this many hours.
INVITATION_HOURS = 14 * 24

_BEFORE_ANY_CONTACT = -1
# Accounts that share a phone are bucketed newest first, with one bit of a bigint per account.
_BITS_PER_BUCKET = 64
_BUCKET_KEYS = ["phone", "bench"]
_VERDICT_SCHEMA = {
    "phone": "bigint",
    "bench": "bigint",
    "seat": "int",
    "welcoming": "boolean",
}
_INVITATION_SCHEMA = {
    "external_id": "string",
    "phone": "bigint",
    "event_id": "bigint",
    "starts_at": "timestamp_ntz",
    "distance": "double",
}


def maintain_audience(
    contacts: DataFrame,
    sources: Sources,
    path: str,
    voter_scores: Sequence[int] = SUPPORTIVE_SCORES,
) -> StreamJob:
    """Incrementally maintain the result of ``audiences.supporters`` over the contact stream.

    Accounts and phones from ``sources`` are treated as static and partitioned by key once. Every
    account is initially eligible. The first query upserts each micro-batch's voters and looks up
    the bit positions of its accounts. The second keeps two bits per account in the state store,
    tracking whether it ever had a negative or a positive support status. As a result, no batch
    reads the output of earlier ones, and a placeholder phone shared by a third of all accounts
    becomes many small keys instead of one hot key.
    """
    spark = sources.spark

    def build_account_lookups() -> tuple[StaticLookupTable, StaticLookupTable]:
        owners = StaticLookupTable(
            spark,
            f"{path}/benches",
            _BUCKET_KEYS,
            partial(_owners_with_bit_positions, sources),
        )
        get_positions = partial(
            owners.rows.select, "actionkit_id", *_BUCKET_KEYS, "seat"
        )
        return owners, StaticLookupTable(
            spark, f"{path}/seats", ["actionkit_id"], get_positions
        )

    def get_voter_phones() -> DataFrame:
        return audiences.get_best_cell_phones(sources.phones, "person_id").distinct()

    (owners_by_bucket, positions_by_account), phones_by_voter = run_concurrently(
        spark,
        build_account_lookups,
        partial(
            StaticLookupTable, spark, f"{path}/cells", ["person_id"], get_voter_phones
        ),
    )
    voters = ChangeLog(spark, f"{path}/voters", AUDIENCE_SCHEMA, list(AUDIENCE_SCHEMA))
    top_accounts = ChangeLog(
        spark, f"{path}/accounts", {**AUDIENCE_SCHEMA, "bench": "bigint"}, _BUCKET_KEYS
    )
    status_staging = StagingFolder(spark, f"{path}/verdicts", _VERDICT_SCHEMA)

    def process_contacts(batch_df: DataFrame, batch_id: int) -> None:
        def upsert_voters() -> None:
            phones_df = phones_by_voter.near(batch_df.filter("actionkit_id IS NULL"))
            voters.apply(
                audiences.build_voter_audience(batch_df, phones_df, voter_scores),
                batch_id,
            )

        def stage_account_statuses() -> None:
            positions_df = positions_by_account.near(batch_df)
            status_staging.send(
                positions_df.join(
                    audiences.get_account_support_status(batch_df), "actionkit_id"
                )
            )

        run_concurrently(spark, upsert_voters, stage_account_statuses)

    def update_top_accounts(batch_df: DataFrame, batch_id: int) -> None:
        with passing_tables(spark) as materialize_temp:
            buckets_df = materialize_temp(batch_df, "benches")
            candidates_df = owners_by_bucket.near(buckets_df).join(
                buckets_df, _BUCKET_KEYS
            )
            flagged_df = candidates_df.withColumn(
                DELETED_COLUMN, getbit("refusing", "seat") == 1
            )
            top_accounts.apply(
                first_per_group(flagged_df, _BUCKET_KEYS, [DELETED_COLUMN, "seat"]),
                batch_id,
            )

    def read_audience() -> DataFrame:
        accounts_df = first_per_group(top_accounts.read(), ["phone"], ["bench"])
        return accounts_df.select(*AUDIENCE_SCHEMA).unionByName(voters.read())

    if not top_accounts.has(_BEFORE_ANY_CONTACT):
        top_accounts.apply(
            owners_by_bucket.rows.filter("seat = 0"), _BEFORE_ANY_CONTACT
        )
    writers = {
        "contacts": foreach_update_batch(contacts, process_contacts),
        "benches": foreach_update_batch(
            _refusal_bitmasks(status_staging.arrivals), update_top_accounts
        ),
    }
    return StreamJob(spark, path, writers, read_audience, chained=True)


def _owners_with_bit_positions(sources: Sources) -> DataFrame:
    """Return an audience row for each account and each of its best cell phones.

    ``bench`` is the account's bucket for that phone, and ``seat`` is its bit position.
    """
    owners_df = materialize(
        audiences.get_account_phones(sources.accounts, sources.phones), "owners"
    )
    return number_rows(
        owners_df, ["phone"], audiences.newest_owner_order(), "place"
    ).select(
        ids.external_id(ids.ACCOUNT_PREFIX, "actionkit_id").alias("external_id"),
        *list(AUDIENCE_SCHEMA)[1:],
        "actionkit_id",
        expr(f"(place - 1) div {_BITS_PER_BUCKET} AS bench"),
        expr(f"int((place - 1) % {_BITS_PER_BUCKET}) AS seat"),
    )


def _refusal_bitmasks(statuses: DataFrame) -> DataFrame:
    """Return a bitmask of the accounts still ``refusing`` for each bucket with any refusal."""
    bit = expr("shiftleft(1L, seat)")
    is_positive = col("welcoming")
    negative_mask, positive_mask = (
        bit_or(when(condition, bit).otherwise(0))
        for condition in (~is_positive, is_positive)
    )
    buckets_df = statuses.groupBy(_BUCKET_KEYS).agg(
        negative_mask.alias("said_no"), positive_mask.alias("said_yes")
    )
    return buckets_df.filter("said_no <> 0").selectExpr(
        *_BUCKET_KEYS, "said_no & ~said_yes AS refusing"
    )


def invite_new_accounts(
    accounts: DataFrame,
    sources: Sources,
    path: str,
    radius: int = DEFAULT_RADIUS,
    edition: str = "",
) -> StreamJob:
    """Match each new account that has a best cell phone to its nearest upcoming open shift.

    Phones are partitioned by account and shifts by ZIP, so each micro-batch reads only what it
    needs. Starting the job with a different ``edition`` rebuilds both lookups from ``sources``;
    a different ``radius`` rebuilds the shift lookup.
    """
    spark = sources.spark
    invitations = ChangeLog(
        spark, f"{path}/invitations", _INVITATION_SCHEMA, ["external_id"]
    )

    def get_min_phone_per_account() -> DataFrame:
        phones_df = audiences.get_best_cell_phones(sources.phones, "actionkit_id").toDF(
            "id", "phone"
        )
        return phones_df.groupBy("id").agg(F.min("phone").alias("phone"))

    def get_best_shifts() -> DataFrame:
        """Return the best open shift per ZIP and start time, as no other can be selected."""
        nearby_df = join_zips_in_radius(
            build_shift_catalog(sources).filter(is_open()), sources.zip_pairs, radius
        )
        nearest_df = select_nearest_open_shift(nearby_df, ["zip", "starts_at"])
        return nearest_df.select("zip", "event_id", "starts_at", "distance")

    phones_by_account, shifts_by_zip = run_concurrently(
        spark,
        partial(
            StaticLookupTable,
            spark,
            f"{path}/cells",
            ["id"],
            get_min_phone_per_account,
            edition,
        ),
        partial(
            StaticLookupTable,
            spark,
            f"{path}/offers",
            ["zip"],
            get_best_shifts,
            f"{edition} {radius}",
        ),
    )

    def upsert_invitations(batch_df: DataFrame, batch_id: int) -> None:
        created_at = col("created_at")
        starts_at = col("starts_at")
        candidates_df = salted_join(
            batch_df.select("id", "zip", "created_at"),
            shifts_by_zip.near(batch_df),
            ["zip"],
        )
        in_window = (starts_at > created_at) & (
            starts_at <= created_at + hours_interval(INVITATION_HOURS)
        )
        invitations_df = (
            select_nearest_open_shift(candidates_df.filter(in_window), ["id"])
            .join(phones_by_account.near(batch_df), "id")
            .withColumn("external_id", ids.external_id(ids.ACCOUNT_PREFIX, "id"))
        )
        invitations.apply(invitations_df, batch_id)

    return StreamJob(
        spark,
        path,
        {"invitations": foreach_update_batch(accounts, upsert_invitations)},
        invitations.read,
    )
