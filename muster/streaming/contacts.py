"""Streaming jobs that maintain tables derived from the contact stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    spark_partition_id,
    struct,
    when,
)

from muster.functions import ids
from muster.functions.clock import hours_interval
from muster.functions.support import is_opposed, is_scored, is_supportive
from muster.operators.skew import SALT, get_shuffle_partitions
from muster.storage.changelog import ChangeLog
from muster.streaming.job import StreamJob, foreach_update_batch

# A contact counts as late when it is loaded more than this many hours after its event time.
ALLOWED_LATENESS_HOURS = 24


def ingest_contacts(contacts: DataFrame, path: str) -> StreamJob:
    """Deduplicate and ingest contacts, adding ``student_hash`` and a validation ``verdict``.

    The ``landed`` report reads the ``ok`` partition and ``quarantined`` reads all the others.
    Both are committed together by Spark's file sink.
    """
    is_unidentified = (
        "actionkit_id IS NULL AND person_id IS NULL AND student_hash IS NULL"
    )
    validation_status = (
        when(expr(is_unidentified), "no_person")
        .when(~is_scored(), "bad_score")
        .when(col("contacted_at").isNull(), "no_time")
        .otherwise("ok")
    )
    student_hash = ids.student_hash(col("jsonid")).alias("student_hash")
    validated_df = (
        contacts.select(
            "contact_id",
            "actionkit_id",
            "person_id",
            student_hash,
            "support_int",
            "contacted_at",
        )
        .transform(first_copies)
        .withColumn("verdict", validation_status)
    )
    table_path = f"{path}/contacts"
    writer = (
        validated_df.writeStream.format("parquet")
        .partitionBy("verdict")
        .option("path", table_path)
    )

    def read_contacts() -> DataFrame:
        return contacts.sparkSession.read.schema(validated_df.schema).parquet(
            table_path
        )

    reports = {
        "landed": lambda: read_contacts().filter("verdict = 'ok'"),
        "quarantined": lambda: read_contacts().filter("verdict <> 'ok'"),
    }
    return StreamJob(
        contacts.sparkSession, path, {"contacts": writer}, read_contacts, reports
    )


def track_latest_support(contacts: DataFrame, path: str) -> StreamJob:
    """Track each person's latest support score, first contact and whether they ever opposed."""
    support_df = (
        contacts.withColumn("external_id", ids.contact_owner_id())
        .dropna(subset=["external_id", "contacted_at"])
        .filter(is_scored())
        .groupBy("external_id")
        .agg(
            F.max(struct("contacted_at", "contact_id", "support_int")).alias("latest"),
            F.min("contacted_at").alias("first_contacted_at"),
            bool_or(is_opposed()).alias("ever_opposed"),
        )
        .select(
            "external_id",
            "latest.support_int",
            "latest.contacted_at",
            "latest.contact_id",
            "first_contacted_at",
            "ever_opposed",
        )
    )
    return _build_upsert_job(support_df, path, "support", ["external_id"])


def count_daily_contacts(contacts: DataFrame, path: str) -> StreamJob:
    """Count distinct contacts per day and state. Late arrivals count toward their event date."""
    is_late = col("loaded_at") > col("contacted_at") + hours_interval(
        ALLOWED_LATENESS_HOURS
    )
    daily_counts_df = (
        contacts.dropna(subset=["contacted_at"])
        .select("contact_id", "contacted_at", "loaded_at", "voter_state", "support_int")
        .transform(first_copies)
        .groupBy(col("contacted_at").cast("date").alias("contact_day"), "voter_state")
        .agg(
            count("*").alias("contacts"),
            count_if(is_supportive()).alias("supportive"),
            count_if(is_opposed()).alias("opposed"),
            count_if(is_late).alias("late"),
        )
    )
    return _build_upsert_job(
        daily_counts_df, path, "days", ["contact_day", "voter_state"]
    )


def first_copies(contacts: DataFrame) -> DataFrame:
    """Deduplicate by ``contact_id`` in two stages to avoid skew.

    Streaming deduplication runs only after the shuffle, so all copies of a heavily duplicated
    contact would go to one task. Deduplicating first on a key salted by input partition leaves at
    most one copy per partition. The cost is a second state store key for every contact.
    """
    salt = spark_partition_id() % get_shuffle_partitions(contacts.sparkSession)
    partially_deduped_df = contacts.withColumn(SALT, salt).dropDuplicates(
        ["contact_id", SALT]
    )
    return partially_deduped_df.drop(SALT).dropDuplicates(["contact_id"])


def _build_upsert_job(
    aggregated_df: DataFrame, path: str, name: str, keys: list[str]
) -> StreamJob:
    spark = aggregated_df.sparkSession
    table = ChangeLog(spark, f"{path}/{name}", dict(aggregated_df.dtypes), keys)
    return StreamJob(
        spark,
        path,
        {name: foreach_update_batch(aggregated_df, table.apply)},
        table.read,
    )
