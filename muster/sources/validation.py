"""Data quality checks that quarantine source rows that cannot be matched or texted."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    lit,
    size,
    when,
)

from muster.functions.phones import is_valid_phone
from muster.functions.support import is_scored
from muster.operators.skew import find_hot_groups, salted_join
from muster.session import run_concurrently, union_all
from muster.sources.lookups import states
from muster.sources.tables import Sources
from muster.storage.snapshots import StoredTable

# For each source, maps rule names to the columns they validate.
VALIDATION_RULES = {
    "accounts": {"bad_zip": "zip", "bad_state": "state"},
    "contacts": {
        "bad_zip": "voter_zip",
        "bad_state": "voter_state",
        "bad_score": "support_int",
        "no_account": "actionkit_id",
    },
    "constituents": {"bad_zip": "zip", "bad_state": "state", "bad_phone": "phone"},
    "students": {"bad_zip": "zip", "bad_state": "state"},
    "shifts": {"bad_zip": "zip", "bad_state": "state"},
    "phones": {"bad_phone": "phone", "no_account": "actionkit_id"},
}
PASSED, QUARANTINED = "passed", "quarantined"


def validate(sources: Sources, path: str) -> DataFrame:
    """Validate each source, write it to ``<path>/<source>`` and return failure counts per rule.

    Each table is written in one pass, partitioned by ``verdict``, so passed and quarantined counts
    always sum to the total. Raises ``SchemaMismatch`` before writing if any schema is invalid.
    """
    sources.tables(*VALIDATION_RULES, "lookups", "zip_pairs")

    def validate_source(name: str) -> DataFrame:
        table = StoredTable(sources.spark, f"{path}/{name}")
        return _count_failures(
            name, table.write(with_verdict(sources, name), partition_by=["verdict"])
        )

    counts = run_concurrently(
        sources.spark, *(partial(validate_source, name) for name in VALIDATION_RULES)
    )
    return union_all(counts)


def with_verdict(sources: Sources, name: str) -> DataFrame:
    """Return a source table with ``broken_rules`` and ``verdict`` columns added."""
    source_df = df = sources.table(name)
    violations = []
    for rule, column in VALIDATION_RULES[name].items():
        match_flag = f"_known_{column}"
        if (valid_values := _known_values(sources, rule)) is not None:
            lookup = valid_values.toDF(column).withColumn(match_flag, lit(True))
            df = salted_join(
                df, lookup, [column], "left", find_hot_groups(source_df, [column])
            )
        violations.append(
            when(_violates_rule(rule, col(column), col(match_flag)), rule)
        )
    verdict = when(size("broken_rules") == 0, PASSED).otherwise(QUARANTINED)
    checked_df = df.select(
        *source_df.columns, array_compact(array(*violations)).alias("broken_rules")
    )
    return checked_df.withColumn("verdict", verdict)


def _known_values(sources: Sources, rule: str) -> DataFrame | None:
    match rule:
        case "bad_zip":
            return sources.zip_pairs.select("zip_2").distinct()
        case "bad_state":
            return states(sources.lookups).select("state")
        case "no_account":
            return sources.accounts.select("id")
    return None


def _violates_rule(rule: str, value: Column, is_known: Column) -> Column:
    match rule:
        case "bad_phone":
            return value.isNull() | ~is_valid_phone(value)
        case "bad_score":
            return ~is_scored()
        case "no_account":
            return value.isNotNull() & is_known.isNull()
    return is_known.isNull()


def _count_failures(name: str, checked_df: DataFrame) -> DataFrame:
    rules = list(VALIDATION_RULES[name])
    failures = (
        count_if(array_contains("broken_rules", rule)).alias(rule) for rule in rules
    )
    return (
        checked_df.agg(count("*").alias("total_rows"), *failures)
        .unpivot("total_rows", rules, "rule", "failed_rows")
        .select(lit(name).alias("source"), "rule", "total_rows", "failed_rows")
    )
