"""Reports on phone overlap across any number of lists.

Lists are hashed into *blocks* of about ``block_lists`` lists, and each phone's lists are collected
per block. This limits skew: a placeholder number on every list produces many small rows that are
distributed across the cluster, rather than one large row. Block size never affects the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    xxhash64,
)

from muster.errors import InvalidSetting
from muster.operators.exclusions import NATIONWIDE, get_listed_phones
from muster.operators.skew import find_hot_groups, salted_join
from muster.storage.scratch import materialize, get_observed_metrics

LISTS_PER_BLOCK = 256
# Time bucket size in days. Lists are only compared with those active in the same period.
_PERIOD_DAYS = 16


def list_overlap(list_rows: DataFrame, block_lists: int = LISTS_PER_BLOCK) -> DataFrame:
    """Return the shared phone count and Jaccard similarity of each pair of overlapping lists.

    Phones are pre-aggregated by their list memberships in each pair of blocks. List pairs are
    generated from those counts rather than per phone, and each distinct pair is one output row.
    """
    phone_lists = _lists_per_block(list_rows, _list_block_id(list_rows, block_lists))
    block_pairs = _block_pairs(phone_lists).filter("block <= other_block")
    block_pairs = block_pairs.groupBy("lists", "others").agg(count("*").alias("phones"))
    block_pairs = materialize(block_pairs, "list-sets").withColumn(
        "one", explode("lists")
    )
    sizes = block_pairs.filter("lists = others").groupBy("one").agg(F.sum("phones"))
    return (
        block_pairs.selectExpr(
            "one", "phones", "lists = others AS is_own", "explode(others) AS other"
        )
        .filter("one < other OR NOT is_own")
        .selectExpr(
            "least(one, other) AS list_a", "greatest(one, other) AS list_b", "phones"
        )
        .groupBy("list_a", "list_b")
        .agg(F.sum("phones").alias("shared"))
        .join(sizes.toDF("list_a", "phones_a"), "list_a")
        .join(sizes.toDF("list_b", "phones_b"), "list_b")
        .select("list_a", "list_b", "phones_a", "phones_b", "shared")
        .withColumn("overlap", expr("shared / (phones_a + phones_b - shared)"))
    )


def exclusion_breaches(
    list_rows: DataFrame, ledger: DataFrame, block_lists: int = LISTS_PER_BLOCK
) -> DataFrame:
    """Find phones that were added to a list while on an earlier list that was still active."""
    block_id = _list_block_id(ledger, block_lists)
    # The block count is based on the ledger, so drop unrecorded lists to avoid oversized blocks.
    hot_keys = find_hot_groups(list_rows, ["table_name"])
    list_names = ledger.select("table_name").distinct()
    recorded_rows = salted_join(
        list_rows.select("table_name", "cell"), list_names, ["table_name"], hot=hot_keys
    )
    memberships = (
        _block_pairs(_lists_per_block(recorded_rows, block_id))
        .filter("size(lists) > 1 OR block <> other_block")
        .select("phone", "other_block", "others", explode("lists").alias("table_name"))
    )
    join_keys = ["table_name", "other_block"]
    memberships = materialize(memberships, "memberships")
    earliest_breach = get(
        "binding", array_position("binding.table_name", get("breached", 0)) - 1
    )
    return (
        salted_join(memberships, _required_exclusions(ledger, block_id), join_keys)
        .withColumn("breached", array_intersect("binding.table_name", "others"))
        .filter(size("breached") > 0)
        .groupBy("table_name", "phone")
        .agg(
            F.sum(size("breached")).alias("earlier_lists"),
            F.min(earliest_breach)["table_name"].alias("first_list"),
        )
    )


def _list_block_id(df: DataFrame, block_lists: int) -> Column:
    """Hash ``table_name`` to a block ID, deriving the block count from the lists in ``df``."""
    if block_lists < 1:
        raise InvalidSetting(f"a block holds at least one list, not {block_lists}")
    num_blocks = 1 + df.select("table_name").distinct().count() // block_lists
    return pmod(xxhash64("table_name"), num_blocks)


def _lists_per_block(list_rows: DataFrame, block_id: Column) -> DataFrame:
    """Collect the sorted, deduplicated ``lists`` for each phone and ``block``."""
    list_names = sort_array(collect_list("table_name")).alias("lists")
    phone_lists = (
        get_listed_phones(list_rows)
        .groupBy("phone", block_id.alias("block"))
        .agg(list_names)
    )
    return materialize(phone_lists, "lists-per-phone", last_block=F.max("block"))


def _block_pairs(phone_lists: DataFrame) -> DataFrame:
    """Pair each row with its phone's lists (``others``) per ``other_block``, including its own."""
    same_block = phone_lists.withColumns(
        {"other_block": col("block"), "others": col("lists")}
    )
    if not get_observed_metrics(phone_lists)["last_block"]:
        return same_block
    other_lists = phone_lists.toDF("phone", "other_block", "others")
    hot_keys = find_hot_groups(
        phone_lists, ["phone"], fan_out=get_observed_metrics(phone_lists)["last_block"]
    )
    cross_block = salted_join(phone_lists, other_lists, ["phone"], hot=hot_keys).filter(
        "block <> other_block"
    )
    return same_block.unionByName(
        cross_block.repartition("phone", "block", "other_block")
    )


def _required_exclusions(ledger: DataFrame, block_id: Column) -> DataFrame:
    """Collect the lists each list had to exclude (``binding``) per ``other_block``, earliest first.

    Each earlier list is exploded into one row per period in which it was active, up to the period
    of the last pull. Joining on period keeps the cost linear in campaign length, not quadratic.
    """
    first_pulls = ledger.groupBy("table_name").agg(
        F.min("created_at").alias("pulled_at")
    )
    list_states = ledger.groupBy("table_name", "state").agg(
        F.max("event_date").alias("last_day")
    )
    list_states = list_states.join(first_pulls, "table_name").withColumn(
        "period", _period_index("pulled_at")
    )
    list_states = materialize(list_states, "list-areas", last_period=F.max("period"))
    last_period = least(
        _period_index("last_day"), lit(get_observed_metrics(list_states)["last_period"])
    )
    earlier_lists = list_states.filter("last_day > CAST(pulled_at AS DATE)").select(
        "state",
        "last_day",
        block_id.alias("other_block"),
        struct("pulled_at", "table_name").alias("earlier"),
        explode(sequence("period", last_period)).alias("period"),
    )
    applicable_states = explode(array("state", lit(NATIONWIDE))).alias("state")
    return (
        list_states.select("table_name", "pulled_at", "period", applicable_states)
        .distinct()
        .join(earlier_lists, ["state", "period"])
        .filter("earlier.pulled_at < pulled_at AND last_day > CAST(pulled_at AS DATE)")
        .groupBy("table_name", "other_block")
        .agg(sort_array(collect_set("earlier")).alias("binding"))
    )


def _period_index(time_column: str) -> Column:
    return floor(unix_date(col(time_column).cast("date")) / _PERIOD_DAYS)
