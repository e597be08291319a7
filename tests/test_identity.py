"""Tests for connected components, identity resolution and venue names. All data is synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from muster.jobs import people
from muster.operators import identity
from muster.operators.components import connected_components, label_components
from muster.operators.identity import match_pledge_cards, resolve_identities
from muster.operators.venues import canonical_venues
from muster.storage.scratch import materialize, get_observed_metrics
from tests.support import make_df, rows, make_shift, make_sources, sql_rows


def test_chains_stars_and_cycles_are_each_one_component(either):
    rng = random.Random(2)
    chain = rng.sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), *((399, leaf) for leaf in range(200, 399))]
    edges += [(500, 501), (501, 502), (502, 500), (501, 500), (600, 600)]
    expected = [(node, 0) for node in range(150)] + [
        (node, 200) for node in range(200, 400)
    ]
    expected += [(node, 500) for node in (500, 501, 502)]
    components_df = connected_components(make_df(either, "a bigint, b bigint", edges))
    labelled_df = label_components(components_df, F.min("node").alias("lowest"))
    assert rows(labelled_df, "node", "lowest") == expected


@pytest.fixture(scope="module")
def neighbourhood(spark):
    rng = random.Random(4)

    def random_name(length=9):
        return "".join(rng.choices("bcdfghjklm", k=length))

    def make_voter(person_id, first_name, last_name, zip_code=None):
        names = {"contact_first_name": first_name, "contact_last_name": last_name}
        return {"person_id": person_id, "voter_zip": zip_code, **names}

    long_name = random_name(41)
    accounts = [
        (1, "Renée", "O'Marrow", "01234"),
        (2, "Tobin", "O'Marrow", "01234"),
        (3, "Unknown", "Fell", "05555"),
        (4, "UNKNOWN", "Fell", "05555"),
        (5, "Bob", "Lake", "06666"),
        (6, long_name, "Moor"),
        (7, long_name[:20] + "z" + long_name[21:], "Moor"),
        *((account_id, "Sam", "Common", "04185") for account_id in range(10, 30)),
        *(
            (account_id, random_name(), random_name(), "04185")
            for account_id in range(100, 400)
        ),
    ]
    phones = [(1005550100, 1), (1005550100, 2), (9999999999, 10), (9999999999, 11)]
    phones += [(1005550105, 5), (1005550105, None, 8), (1005550106, 6), (1005550106, 7)]
    phones += [(1005550112, 12), (5550112, 13), (1005550100, None, 9)]
    contacts = [
        make_voter(7, "RENEE ", "omarow", "1234"),
        make_voter(8, "Bob", "Lake", "06666"),
    ]
    contacts += [
        make_voter(8, "Robert", "Lake", "06666"),
        make_voter(9, "Ulla", "Quist"),
    ] * 2
    return make_sources(
        spark,
        accounts=accounts,
        phones=phones,
        contacts=[*contacts, make_voter(9, "Tobin", "O'Marrow")],
        constituents=[("nurses", "m_1", "Rennee", "O’Marrow", 11005550100, "09999")],
        students=[(None, 9, "app", "renee", "Newname", None, None, "(100) 555-0100")],
        pledge_cards=[
            (1, "Tobni", "Omarrow", 5550100, "01234"),
            (2, "Greta", "O'Marrow", 1005550100, "01234"),
            (3, "Gretta", "O'Marrow", None, "01234"),
            (4, "Sam", "Comon", None, "04185"),
            (5,),
        ],
    )


def test_resolve_identities_merges_name_variants_but_not_household_members(
    neighbourhood,
):
    resolved = resolve_identities(neighbourhood).collect()
    assert sorted(row[:3] for row in resolved if row.cluster_size > 1) == sorted(
        (external_id, cluster[0], len(cluster))
        for cluster in [
            ("ak_1", "app_9", "dnc_7", "m_1"),
            ("ak_5", "dnc_8"),
            ("ak_6", "ak_7"),
            ("ak_12", "ak_13"),
        ]
        for external_id in cluster
    )
    same_name_ids = {row.external_id for row in resolved if row.has_namesake}
    assert same_name_ids == {f"ak_{account_id}" for account_id in range(10, 30)}
    assert [row.external_id for row in resolved if row.is_shared] == ["dnc_9"]


def test_classifies_pledge_cards_as_known_new_or_undecided(neighbourhood):
    assert rows(match_pledge_cards(neighbourhood)) == [
        (1, 1, "ak_2", "known"),
        (2, 2, None, "new"),
        (3, 2, None, "new"),
        (4, 4, None, "undecided"),
        (5, 5, None, "new"),
    ]


def test_fuzzy_matching_recovers_canvasser_confirmed_links(spark, sample_dir):
    """Use contacts with both an account ID and a voter ID as held-out ground truth."""
    matched_df = people.fuzzy_person_matching(spark, sample_dir)
    cluster_by_id = dict(rows(matched_df, "external_id", "cluster_id"))
    confirmed = sql_rows(
        sample_dir,
        """SELECT 'ak_' || actionkit_id, 'dnc_' || person_id FROM contacts
        WHERE actionkit_id IN (SELECT id FROM accounts) AND person_id IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT contact_id) > 1""",
    )
    true_positives = sum(
        cluster_by_id[account] == cluster_by_id[voter] for account, voter in confirmed
    )
    assert true_positives > 0.85 * len(confirmed)

    voters_per_cluster = Counter(
        cluster for key, cluster in cluster_by_id.items() if key.startswith("dnc_")
    )
    assert sum(count > 1 for count in voters_per_cluster.values()) < 0.01 * len(
        voters_per_cluster
    )


def test_venues_resolve_to_canonical_name_or_status(either):
    cases = [
        ("  Oak   Union \t Hall ", "1 Elm St", "Oak Union Hall"),
        ("OAK UNION HALL!", "1 elm st.", "Oak Union Hall"),
        ("Oak Unoin Hall", "2 Elm St", "Oak Unoin Hall"),
        ("Oak Union Hal", "1 Elm St", "Oak Union Hall"),
        ("field hq\nMcKay annex", None, "Field HQ, McKay Annex"),
        ('The "Fen" Rm., 2nd floor', None, "The Fen Room, 2nd Floor"),
        ("hall OF the IBEW 1,000", None, "Hall of the IBEW 1,000"),
        *[("Café Ulm", None, "Café Ulm")] * 60,
        ("cafe ulm", None, "Café Ulm"),
        *[("Lecture Room 101", "3 Elm St", "Lecture Room 101")] * 2,
        ("Lecture Room 102", "3 Elm St", "Lecture Room 102"),
        ("Room tbd", None, "undecided"),
        ("private venue", None, "private"),
        *((venue, None, "unnamed") for venue in ("Unnamed venue", " ? ", "", None)),
    ]
    shifts = [
        make_shift(shift_id, zip="04185", venue=venue, address1=address)
        for shift_id, (venue, address, _) in enumerate(cases)
    ]
    venues_df = canonical_venues(make_sources(either, shifts=shifts).shifts)
    actual = [name or status for _, _, name, status in rows(venues_df)]
    assert actual == [expected for *_, expected in cases]


def make_dense_zip(spark):
    """Build one ZIP with 60 Annas, each with a same-phone typo duplicate, and 50 ambiguous Sams."""
    rng = random.Random(6)
    surnames = ["".join(rng.choices("bcdfghjklm", k=12)) for _ in range(60)]
    spellings = surnames + [surname[1:] for surname in surnames]
    accounts = [
        (account_id, "Anna", name, "04185") for account_id, name in enumerate(spellings)
    ]
    accounts += [
        (account_id, "Sam", "Common", "04185") for account_id in range(200, 250)
    ]
    phones = [(1005550100 + account_id % 60, account_id) for account_id in range(120)]
    cards = [(1, "Anna", surnames[0], 1005550100, "04185")]
    return make_sources(spark, accounts=accounts, phones=phones, pledge_cards=cards)


@pytest.fixture
def stored(monkeypatch):
    """Capture each DataFrame materialized during identity resolution, with its row count."""
    materialized = []

    def materialize_spy(df, label):
        df = materialize(df, label)
        materialized.append((df, get_observed_metrics(df)["rows"]))
        return df

    monkeypatch.setattr(identity, "materialize", materialize_spy)
    return materialized


def test_spelling_variants_are_not_materialized(spark, stored):
    counts = Counter(
        rows(resolve_identities(make_dense_zip(spark)), "cluster_size", "has_namesake")
    )
    assert counts == {(2, False): 120, (1, True): 50}
    assert max(row_count for _, row_count in stored) <= 2 * 170


def test_oversized_blocks_produce_the_same_clusters(strained):
    counts = Counter(
        rows(
            resolve_identities(make_dense_zip(strained)), "cluster_size", "has_namesake"
        )
    )
    assert counts == {(2, False): 120, (1, True): 50}


def test_match_pledge_cards_releases_intermediate_tables(spark, stored):
    assert rows(match_pledge_cards(make_dense_zip(spark))) == [(1, 1, "ak_0", "known")]
    assert (
        sum(row_count for df, row_count in stored if get_observed_metrics(df))
        <= 2 * 171
    )
