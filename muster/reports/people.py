"""Audience quality reports: duplicates, ineligible people and remaining reach."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    lower,
    struct,
    when,
    zeroifnull,
)

from muster.functions import ids
from muster.functions.support import is_opposed, is_scored, is_supportive
from muster.functions.text import squeeze_spaces, normalize_zip
from muster.operators.blocked_names import find_matching_names
from muster.operators.exclusions import mark_taken
from muster.operators.skew import salted_join
from muster.session import run_concurrently, union_all


def shared_phones(audience: DataFrame) -> DataFrame:
    """Return the phone numbers shared by multiple audience members."""

    def count_distinct_ids(prefix: str) -> Column:
        external_id = col("external_id")
        return count_distinct(when(external_id.startswith(prefix), external_id))

    return (
        audience.groupBy("phone")
        .agg(
            count_distinct_ids(ids.ACCOUNT_PREFIX).alias("account_ids"),
            count_distinct_ids(ids.VOTER_PREFIX).alias("voter_ids"),
            count_distinct("zip").alias("zips"),
            F.min("external_id").alias("first_id"),
        )
        .filter("account_ids + voter_ids > 1")
    )


def opposed_supporters(audience: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return audience members whose latest response was opposed, with their response counts."""
    return (
        contacts.filter(is_scored())
        .select(
            "contact_id", "actionkit_id", "person_id", "support_int", "contacted_at"
        )
        .distinct()
        .withColumn("external_id", explode(ids.account_and_voter_ids()))
        .dropna(subset=["external_id"])
        .groupBy("external_id")
        .agg(
            F.max(struct("contacted_at", "contact_id", "support_int")).alias("latest"),
            count_if(is_supportive()).alias("supportive"),
            count_if(is_opposed()).alias("opposed"),
        )
        .select(
            "external_id",
            "latest.support_int",
            "latest.contacted_at",
            "supportive",
            "opposed",
        )
        .filter(is_opposed())
        .join(audience.select("external_id").distinct(), "external_id", "left_semi")
    )


def remaining_audience(audience: DataFrame, excluded_phones: DataFrame) -> DataFrame:
    """Count a stored audience's members per state, and how many have a non-excluded phone."""
    is_available = ~col("is_taken")
    return (
        mark_taken(audience, excluded_phones)
        .groupBy("state")
        .agg(
            count_distinct("external_id").alias("people"),
            count_distinct(when(is_available, col("external_id"))).alias("free_people"),
            count_distinct(when(is_available, col("phone"))).alias("free_phones"),
        )
        .withColumn("free_share", col("free_people") / col("people"))
    )


def blocked_name_hits(audience: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count the rows, people and spellings each pattern matches, and the rows only it matches."""
    matched_names = find_matching_names(audience, patterns).withColumn(
        "is_sole", count("*").over(Window.partitionBy("first_name")) == 1
    )
    match_counts = (
        salted_join(audience, matched_names.distinct(), ["first_name"])
        .groupBy("name_pattern")
        .agg(
            count("*").alias("matched_rows"),
            count_distinct("external_id").alias("people"),
            count_distinct("first_name").alias("spellings"),
            count_if("is_sole").alias("sole_rows"),
        )
    )
    return patterns.join(match_counts, "name_pattern", "left").fillna(0)


def repairable_zips(audience: DataFrame, zip_pairs: DataFrame) -> DataFrame:
    """Return the raw ZIPs that match a known ZIP only after normalization."""
    known_zips = zip_pairs.select("zip_2").distinct()
    return (
        audience.groupBy("zip")
        .agg(count_distinct("external_id").alias("supporters"))
        .withColumn("repaired_zip", normalize_zip(col("zip")))
        .join(known_zips.toDF("zip"), "zip", "left_anti")
        .join(known_zips.toDF("repaired_zip"), "repaired_zip", "left_semi")
        .select("zip", "repaired_zip", "supporters")
    )


def school_mapping_check(schools: DataFrame, students: DataFrame) -> DataFrame:
    """Count the events, matched students and ``near_misses`` for each mapped school.

    A near miss is a student whose school differs from the mapped name only in case or spacing,
    counted once for each such spelling.
    """

    def normalize_name(column: str) -> Column:
        return lower(squeeze_spaces(col(column))).alias("loose_name")

    def count_students_if(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("people"))))

    event_counts = schools.groupBy("school_name").agg(
        normalize_name("school_name"), count("*").alias("events")
    )
    student_counts = students.groupBy("institution_name").agg(
        normalize_name("institution_name"),
        count_distinct("external_id").alias("people"),
    )
    is_exact = col("institution_name") == col("school_name")
    return (
        event_counts.join(student_counts, "loose_name", "left")
        .groupBy("school_name", "events")
        .agg(
            count_students_if(is_exact).alias("students"),
            count_students_if(~is_exact).alias("near_misses"),
        )
    )


def find_frequent_values(
    fields: Mapping[str, DataFrame], min_support: float
) -> DataFrame:
    """Return values whose relative frequency exceeds ``min_support`` in each one-column DataFrame.

    The first pass builds a bounded candidate set with no false negatives (Karp, Shenker and
    Papadimitriou, 2003). The second counts only the candidates, so rare values are never shuffled.
    """

    def count_candidates(field: str, df: DataFrame) -> DataFrame:
        values = df.toDF("value").dropna()
        candidates = values.freqItems(["value"], min_support).first()[0]
        candidate_col = when(col("value").isin(candidates), col("value").cast("string"))
        counts = values.groupBy(candidate_col.alias("value")).agg(
            count("*").alias("estimate")
        )
        summary = counts.agg(
            collect_list(struct("value", "estimate")).alias("counts"),
            F.sum("estimate").alias("total"),
        )
        return summary.select(lit(field).alias("field"), inline("counts"), "total")

    spark = next(iter(fields.values())).sparkSession
    results = run_concurrently(
        spark, *(partial(count_candidates, *field) for field in fields.items())
    )
    is_frequent = col("value").isNotNull() & (
        col("estimate") > col("total") * min_support
    )
    return union_all(results).filter(is_frequent)
