"""Identity resolution: cluster ids that belong to the same household or person."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    nullif,
    overlay,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from muster.functions import ids
from muster.functions.phones import is_personal_phone
from muster.functions.text import normalize_for_matching, normalize_zip
from muster.operators.audiences import normalize_supplied_audience, select_voter_details
from muster.operators.components import (
    connected_components,
    label_components,
    link_by_key,
)
from muster.operators.skew import (
    HotGroups,
    group_window,
    find_hot_groups,
    is_in_groups,
    salted_join,
    estimate_task_count,
)
from muster.session import run_concurrently, defaults
from muster.sources.tables import Sources
from muster.storage.scratch import release_materialized, materialize

# Pattern for placeholder names, applied after normalization.
NOT_A_NAME = (
    r"\A(.?|na|none|null|noname|unknown|anonymous|test(er|ing)?|asdf.*|x+|.*[0-9].*)\z"
)
# Modulus that strips the area code from a phone number.
_LOCAL_NUMBERS = 10**7
# Sentinel evidence values, used alongside local numbers to match similar names within a ZIP.
_RARE_NAME, _NAME_ALONE = -1, -2
# Every step materializes its result, so its shuffle files can be deleted as soon as it finishes.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for matching two ids to the same person.

    Attributes:
        namesake_risk: A name and ZIP are enough to match only if the expected number of people
            with that name in the ZIP is below this value.
        typo_letters: Minimum name length for fuzzy matching. Shorter names that differ, like Jan
            and Ian, are usually distinct names. Lower it to link more records.
    """

    namesake_risk: float = 0.01
    typo_letters: int = 4


def get_phone_owners(phones: DataFrame) -> DataFrame:
    """Map each ``phone``, regardless of rank, to the ``external_id`` of its account and voter."""
    owners = explode(ids.account_and_voter_ids()).alias("external_id")
    return phones.select(owners, "phone").dropna(subset=["external_id"])


def cluster_by_phone(phones: DataFrame) -> DataFrame:
    """Cluster accounts and voters that are transitively connected by shared phones."""
    owners = get_phone_owners(phones)
    personal_phones = owners.filter(is_personal_phone(col("phone")))
    components = connected_components(
        link_by_key(personal_phones, ["phone"], "external_id")
    )
    return _assign_clusters(owners, components.withColumnRenamed("node", "external_id"))


def resolve_identities(
    sources: Sources,
    thresholds: MatchThresholds = MatchThresholds(),
    others: DataFrame | None = None,
) -> DataFrame:
    """Cluster all account, voter, constituent and student ids by person.

    ``others`` adds records with an ``external_id``, first and last name, ``zip`` and ``phone``.
    Case, accents, whitespace, phones and ZIPs are normalized first. Two ids are then linked if,
    for any of their name spellings, they have

    * the same phone and first name, or the same phone and last name and a similar first name
      (household members share a phone and last name, so those alone are not enough), or
    * the same ZIP, an exact match on one name and a fuzzy match on the other, and either the same
      last seven phone digits or a name too rare in a ZIP of that size to be a coincidence.

    There is no pairwise comparison: each rule generates match keys, and ids sharing a key are
    linked. Returns ``external_id``, ``cluster_id`` (the person's lowest id), ``cluster_size`` and
    two review flags. ``has_namesake``: another cluster in the ZIP has a matching name, with no
    evidence of whether it is the same person. ``is_shared``: the id was also used with a
    completely different name, which is excluded from matching.
    """
    with defaults(sources.spark, _FREE_SHUFFLES):
        members = _assign_components(_build_mentions(sources, others), thresholds)
    flags = ["has_namesake", "is_shared"]
    clustered = label_components(
        members.filter("component IS NOT NULL"),
        F.min("external_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
    )
    singletons = members.filter("component IS NULL").withColumns(
        {"cluster_id": col("external_id"), "cluster_size": lit(1)}
    )
    return clustered.unionByName(singletons).select(
        "external_id", "cluster_id", "cluster_size", *flags
    )


def match_pledge_cards(
    sources: Sources, thresholds: MatchThresholds = MatchThresholds()
) -> DataFrame:
    """Match each pledge card to a person using ``resolve_identities``.

    Returns ``card_id``, the person's ``first_card_id``, their lowest existing ``external_id``,
    and a ``verdict``: ``known``, ``new``, or ``undecided`` if there is only an ambiguous name match.
    """
    card_external_id = ids.external_id(ids.PLEDGE_CARD_PREFIX, "card_id")
    cards = sources.pledge_cards.withColumn("external_id", card_external_id)
    may_have_card = (col("cluster_size") > 1) | col("external_id").startswith(
        ids.PLEDGE_CARD_PREFIX
    )
    identities = resolve_identities(sources, thresholds, cards).filter(may_have_card)
    identities = identities.join(
        cards.select("external_id", "card_id"), "external_id", "left"
    )
    identities = materialize(identities, "humans")
    summaries = identities.groupBy("cluster_id").agg(
        F.min("card_id").alias("first_card_id"),
        F.min(when(isnull("card_id"), col("external_id"))).alias("known_as"),
    )
    verdict = when(isnotnull("known_as"), "known").when(
        col("has_namesake"), "undecided"
    )
    return salted_join(
        identities.dropna(subset=["card_id"]), summaries, ["cluster_id"]
    ).select(
        "card_id",
        "first_card_id",
        col("known_as").alias("external_id"),
        verdict.otherwise("new").alias("verdict"),
    )


def _assign_components(mentions: DataFrame, thresholds: MatchThresholds) -> DataFrame:
    """Materialize each id with its review flags and ``component`` (null if unlinked)."""
    people = materialize(_build_profiles(mentions), "people")
    phone_edges, zip_edges = run_concurrently(
        people.sparkSession,
        lambda: _link_by_phone_and_name(people, thresholds),
        lambda: _link_by_zip_and_name(people, thresholds),
    )
    edges = phone_edges.unionByName(zip_edges.select("a", "b").dropna())
    components = materialize(connected_components(edges), "linked")
    name_only_matches = zip_edges.selectExpr("key", "b AS node").dropna()
    unmerged = _find_unmerged_nodes(name_only_matches, components).withColumn(
        "has_namesake", lit(True)
    )
    members = (
        people.join(components, "node", "left")
        .join(unmerged, "node", "left")
        .fillna(False)
    )
    members = members.select("external_id", "component", "has_namesake", "is_shared")
    members = materialize(members, "members")
    release_materialized(people, phone_edges, zip_edges, components)
    return members


def _assign_clusters(people: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``cluster_id`` and ``cluster_size`` for each distinct ``external_id`` in ``people``."""
    labelled = label_components(
        components,
        F.min("external_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
    )
    all_ids = (
        people.select("external_id").distinct().join(labelled, "external_id", "left")
    )
    return all_ids.select(
        "external_id",
        coalesce("cluster_id", "external_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _build_mentions(sources: Sources, others: DataFrame | None) -> DataFrame:
    """Union all sources and normalize names and ZIPs. A row represents ``seen`` identical records."""
    accounts = sources.accounts.withColumn(
        "external_id", ids.external_id(ids.ACCOUNT_PREFIX, "id")
    )
    voters = (
        select_voter_details(sources.contacts.dropna(subset=["person_id"]))
        .groupBy("person_id", "first_name", "last_name", "zip")
        .agg(count("*").alias("seen"))
        .withColumn("external_id", ids.external_id(ids.VOTER_PREFIX, "person_id"))
    )
    student_id = when(
        col("origin") == "roster",
        ids.external_id(ids.ROSTER_STUDENT_PREFIX, "student_hash"),
    ).otherwise(ids.external_id(ids.APP_USER_PREFIX, "user_id"))
    parsed_phone = regexp_replace("phone", "[^0-9]", "").try_cast("bigint")
    students = sources.students.withColumn("external_id", student_id).withColumn(
        "phone", explode(array_distinct(array("phone1", "phone2", parsed_phone)))
    )
    source_dfs = [
        accounts,
        voters,
        normalize_supplied_audience(sources.constituents),
        students,
    ]
    records = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [
            *source_dfs,
            get_phone_owners(sources.phones),
            *([] if others is None else [others]),
        ],
    )
    return records.dropna(subset=["external_id"]).select(
        "external_id",
        _normalize_name("first_name").alias("first"),
        _normalize_name("last_name").alias("last"),
        normalize_zip(col("zip")).alias("zip"),
        "phone",
        coalesce("seen", lit(1)).alias("seen"),
    )


def _build_profiles(mentions: DataFrame) -> DataFrame:
    """Collect ``names``, ``zips`` and ``phones`` per id, with a numeric ``node`` for cheap joins.

    If neither part of a name is within a typo of the id's primary name, that name is dropped and
    the id is flagged ``is_shared``.
    """
    name_count = F.sum("seen").over(group_window(["external_id", "first", "last"]))
    spelling = struct(isnull("last").alias("is_partial"), "rarity", "first", "last")
    profiles = (
        mentions.repartition("external_id")
        .withColumn("rarity", -name_count)
        .groupBy("external_id")
        .agg(
            sort_array(collect_set(when(isnotnull("first"), spelling))).alias(
                "spellings"
            ),
            collect_set("zip").alias("zips"),
            collect_set("phone").alias("phones"),
        )
    )

    def is_unrelated_name(name: Column) -> Column:
        primary_name = get("spellings", 0)
        first_differs, last_differs = (
            levenshtein(name[part], primary_name[part], 2) < 0
            for part in ("first", "last")
        )
        return (first_differs & last_differs).eqNullSafe(True)

    names = transform(
        F.filter("spellings", lambda name: ~is_unrelated_name(name)),
        lambda name: struct(name["first"].alias("first"), name["last"].alias("last")),
    )
    return profiles.select(
        "external_id",
        monotonically_increasing_id().alias("node"),
        names.alias("names"),
        "zips",
        "phones",
        exists("spellings", is_unrelated_name).alias("is_shared"),
    )


def _normalize_name(column: str) -> Column:
    return nullif(
        regexp_replace(normalize_for_matching(col(column)), NOT_A_NAME, ""), lit("")
    )


def _normalize_phone(phone: Column) -> Column:
    """Strip the country code. Return null for placeholders and malformed numbers."""
    national = when(phone.between(10**10, 2 * 10**10), phone % 10**10).otherwise(phone)
    return when(is_personal_phone(national), national)


def _extract_local_number(phone: Column) -> Column:
    """Return the last seven digits, as people often omit the area code. Placeholders yield null."""
    is_local = phone.between(_LOCAL_NUMBERS // 10, _LOCAL_NUMBERS - 2)
    return when(is_local | _normalize_phone(phone).isNotNull(), phone % _LOCAL_NUMBERS)


def _numbers(normalize: Callable[[Column], Column]) -> Column:
    return array_distinct(array_compact(transform("phones", normalize)))


def _link_by_phone_and_name(
    people: DataFrame, thresholds: MatchThresholds
) -> DataFrame:
    """Materialize edges (``a``, ``b``) between nodes that match on phone and name."""
    records = people.select("node", "phones", inline("names")).select(
        "node",
        col("first").alias("spelling"),
        "last",
        explode(_numbers(_normalize_phone)).alias("block"),
    )

    def link(blocks: DataFrame, find_shared_groups: Callable) -> DataFrame:
        full_name_keys = transform(
            "variants", lambda first: xxhash64(lit(1), "last", first)
        )
        keys = array_append(full_name_keys, xxhash64(lit(0), "spelling"))
        keyed = blocks.select("node", "block", explode(keys).alias("key"))
        return (
            find_shared_groups(keyed, ["block", "key"])
            .selectExpr("hub AS a", "node AS b")
            .filter("a <> b")
        )

    hot = find_hot_groups(records, ["block"])
    return _link_within_blocks(
        records, link, thresholds, hot, estimate_task_count(people)
    )


def _link_by_zip_and_name(people: DataFrame, thresholds: MatchThresholds) -> DataFrame:
    """Materialize edges (``a``, ``b``) between nodes with similar names in the same ZIP.

    Inconclusive name-only matches have a null ``a`` and carry the name's match ``key`` instead.
    """
    homes = (
        people.select(
            "node",
            "zips",
            _numbers(_extract_local_number).alias("locals"),
            inline("names"),
        )
        .select("node", "first", "last", "locals", explode("zips").alias("zip"))
        .dropna(subset=["last"])
    )
    block_structs = [
        struct(
            xxhash64(lit(exact_col), "zip", exact_col).alias("block"),
            col(fuzzy_col).alias("spelling"),
        )
        for exact_col, fuzzy_col in (("first", "last"), ("last", "first"))
    ]
    exploded_blocks = inline(array(*block_structs))

    def link(blocks: DataFrame, find_shared_groups: Callable) -> DataFrame:
        keyed = blocks.withColumn("variant", explode("variants")).select(
            *("node", "block", "locals", "is_rare", "code"),
            xxhash64("block", "variant").alias("key"),
            (col("variant") == col("spelling")).alias("is_whole"),
        )
        name_matches = find_shared_groups(
            keyed,
            ["block", "key"],
            all_rare=bool_and("is_rare"),
            **_code_range_aggregates(),
        )
        rare_marker = when(col("is_rare"), _RARE_NAME)
        evidence = when(col("all_rare"), array(rare_marker)).otherwise(
            concat("locals", array(rare_marker, lit(_NAME_ALONE)))
        )
        # Identical spellings already match on the full string, so skip their deletion variants.
        with_evidence = name_matches.filter("is_whole OR low_code < high_code").select(
            "node", "block", "key", explode(evidence).alias("ground")
        )
        is_conclusive = col("ground") != _NAME_ALONE
        return (
            find_shared_groups(with_evidence.dropna(), ["block", "key", "ground"])
            .filter(~is_conclusive | (col("hub") != col("node")))
            .select(
                when(is_conclusive, col("hub")).alias("a"),
                col("node").alias("b"),
                when(~is_conclusive, col("key")).alias("key"),
            )
        )

    is_rare = (col("namesakes") < thresholds.namesake_risk).alias("is_rare")
    records = _with_namesake_risk(homes).select(
        "node", "locals", is_rare, exploded_blocks
    )
    hot = find_hot_groups(homes.select(exploded_blocks), ["block"])
    return _link_within_blocks(
        records, link, thresholds, hot, estimate_task_count(people)
    )


def _with_namesake_risk(homes: DataFrame) -> DataFrame:
    """Add ``namesakes``, the expected number of people with the same name in a ZIP of that size."""

    def count_values(column: str) -> tuple[DataFrame, HotGroups]:
        # Materializing the counts without the many singleton values usually allows a broadcast.
        counts = (
            homes.groupBy(column)
            .count()
            .filter("count > 1")
            .toDF(column, f"same_{column}")
        )
        return materialize(counts, "counts"), find_hot_groups(homes, [column])

    columns = ("zip", "first", "last")
    enriched = homes
    count_jobs = (partial(count_values, column) for column in columns)
    total, *column_stats = run_concurrently(
        homes.sparkSession, lambda: max(homes.count(), 1), *count_jobs
    )
    for column, (counts, hot) in zip(columns, column_stats):
        enriched = salted_join(enriched, counts, [column], "left", hot).fillna(
            1, [f"same_{column}"]
        )
    namesakes = (
        col("same_zip") * (col("same_first") / total) * (col("same_last") / total)
    )
    return enriched.withColumn("namesakes", namesakes)


def _link_within_blocks(
    records: DataFrame,
    link: Callable,
    thresholds: MatchThresholds,
    hot: HotGroups,
    num_partitions: int,
) -> DataFrame:
    """Materialize ``link(blocks, find_shared_groups)`` over the blocks with multiple nodes.

    Two spellings that are one typo apart become equal when at most one letter is deleted from
    each. These deletion ``variants`` are only needed in blocks with more than one spelling.
    ``find_shared_groups`` subdivides a block by additional keys. A regular block is shuffled once,
    before variants are generated, and stays in its partition. A hot block is distributed across
    the cluster at every step.
    """
    spelling = col("spelling")
    positions = sequence(lit(1), length(spelling) + 1)
    deletions = transform(
        positions, lambda position: overlay(spelling, lit(""), position, 1)
    )
    allows_typos = expr("low_code < high_code") & (
        length(spelling) >= thresholds.typo_letters
    )
    variants = when(allows_typos, deletions).otherwise(array(spelling))

    def build_edges(rows: DataFrame, find_shared_groups: Callable) -> DataFrame:
        blocks = find_shared_groups(
            rows.withColumn("code", xxhash64(spelling)),
            ["block"],
            **_code_range_aggregates(),
        )
        return link(blocks.withColumn("variants", variants), find_shared_groups)

    is_hot = is_in_groups(["block"], hot) if hot else lit(False)
    edges = build_edges(
        records.filter(~is_hot).repartition(num_partitions, "block"),
        _find_shared_groups,
    )
    if hot:
        edges = edges.unionByName(
            build_edges(records.filter(is_hot), _find_shared_hot_groups)
        )
    return materialize(edges, "links")


def _code_range_aggregates() -> dict[str, Column]:
    return {"low_code": F.min("code"), "high_code": F.max("code")}


def _find_shared_groups(
    rows: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Return rows in multi-node groups, adding ``totals`` and the minimum node as ``hub``."""
    totals |= {"hub": F.min("node"), "highest": F.max("node")}
    window = Window.partitionBy(*keys)
    with_totals = rows.withColumns(
        {name: aggregate.over(window) for name, aggregate in totals.items()}
    )
    return with_totals.filter("hub < highest")


def _find_shared_hot_groups(
    rows: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Compute ``_find_shared_groups`` with a salted join, for groups that may not fit one task."""
    totals |= {"hub": F.min("node"), "highest": F.max("node")}
    rows = materialize(rows, "crowds")
    groups = rows.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in totals.items())
    )
    return salted_join(rows, groups.filter("hub < highest"), keys)


def _find_unmerged_nodes(keys: DataFrame, components: DataFrame) -> DataFrame:
    """Return each ``node`` that shares a match key with a node in a different component."""
    component_id = coalesce("component", "node")
    groups = keys.join(components, "node", "left").groupBy("key")
    ambiguous_keys = groups.agg(
        (F.min(component_id) < F.max(component_id)).alias("is_split")
    ).filter("is_split")
    return salted_join(keys, ambiguous_keys, ["key"]).select("node").distinct()
