"""Unit tests for column expressions. Names, phone numbers and malformed JSON are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, concat, desc, lit

from muster.functions import capacity, clock, ids, phones, sketches, text, wording
from muster.operators.blocked_names import mark_blocked, find_matching_names
from tests.support import make_df


def assert_maps(spark, column_fn, cases, data_type="string"):
    df = make_df(spark, f"value {data_type}", zip(cases))
    assert dict(df.select("value", column_fn(col("value"))).collect()) == cases


def test_title_case_treats_non_alphanumerics_as_word_boundaries(spark):
    cases = {
        "o'NEIL-roe": "O'Neil-Roe",
        "ANN": "Ann",
        " éVA  4th_floor ": " Éva  4th_Floor ",
        "🌻sola\nвелмира": "🌻Sola\nВелмира",
        "": "",
        None: None,
    }
    assert_maps(spark, text.title_case, cases)


def test_patterns_match_whole_names_and_support_only_like_wildcards(spark):
    patterns = ["test%", "_", "%blörp%", "a.n", "x\\%", "%1%2"]
    cases = {
        "TESTER\n2": True,
        " test": False,
        "🌻": True,
        "mr BLÖRP": True,
        "ann": False,
        "A.N": True,
        "a.n\n": False,
        "x\\y": True,
        "1212": True,
        "21": False,
        "": False,
        None: None,
    }
    assert_maps(spark, lambda name: text.matches_any(name, patterns), cases)

    names_df = make_df(spark, "first_name string", zip(cases))
    matched_df = find_matching_names(
        names_df, make_df(spark, "name_pattern string", zip(patterns))
    )
    assert {name for name, _ in matched_df.collect()} == {
        name for name in cases if cases[name]
    }


def test_mark_blocked_handles_large_blocklist(spark):
    patterns = [f"%junk_{i}" for i in range(50_000)] + ["kiss"]
    cases = {
        "my JUNK-49999": True,
        "junk 50000": False,
        "\u212aI\u017fs": True,
        "Ann": False,
    }
    names_df = make_df(spark, "first_name string", zip([*cases, None]))
    flagged_df = mark_blocked(
        names_df, make_df(spark, "name_pattern string", zip(patterns))
    )
    assert dict(flagged_df.collect()) == {**cases, None: False}


def test_repeated_wildcards_avoid_catastrophic_backtracking(spark):
    pattern = "%a" * 9 + "%b"
    assert_maps(
        spark, lambda name: text.matches_any(name, [pattern]), {"a" * 50_000: False}
    )


def test_greeting_name_checks_blocklist_before_truncating(spark):
    cases = {
        "o'NEILL": "O'Nei",
        None: "friend",
        "": "",
        "annabel spam": "friend",
        "Spam": "friend",
    }
    is_blocked = text.matches_any(col("value"), ["%spam", "sp%"])
    assert_maps(spark, lambda name: wording.greeting_name(name, is_blocked, 5), cases)


def test_phone_key_is_the_last_ten_ascii_digits(spark):
    cases = {
        "+11005550100": 1005550100,
        "0005550100": 5550100,
        "+11005550100 ": None,
        "1005550100\n": None,
        "+100555010": None,
        "١٠٠٥٥٥٠١٠٠": None,
        "5550100": None,
        None: None,
    }
    assert_maps(spark, phones.phone_key, cases)


def test_cell_number_round_trips_regardless_of_length(spark):
    cases = {number: number for number in (1005550100, 5550100, 11005550100, None)}
    assert_maps(
        spark,
        lambda key: phones.parse_cell_number(phones.format_cell_number(key)),
        cases,
        "bigint",
    )


def test_student_hash_requires_valid_json_and_a_top_level_string(spark):
    cases = {
        '{"a": 1, "student_hash": "ab"}': "ab",
        '{"student\\u005fhash": "a\\"b"}': 'a"b',
        '{"student_hash": "ab", "x": 1, "x": 2}': "ab",
        '{"student_hash": "12"}': "12",
        '{"student_hash": 12}': None,
        '{"student_hash": ""}': None,
        '{"student_hash": null}': None,
        '{"student_hash": {"student_hash": "ab"}}': None,
        '{"old": {"student_hash": "ab"}}': None,
        '{"student_hash": "ab"': None,
        '{"student_hash": "ab", "x": oops}': None,
        '{"student_hash": "ab", "x": [1,}': None,
        '{"x": 01, "student_hash": "ab"}': None,
        '{"student_hash": "ab",}': None,
        '{"STUDENT_HASH": "ab", "x": "student_hash"}': None,
        '{"student_hash": "ab"} x': None,
        '{"student_hash": "ab"}, 1': None,
        '{"student_hash": "ab"}]': None,
        "{'student_hash': 'ab'}": None,
        "": None,
        None: None,
    }
    assert_maps(spark, ids.student_hash, cases)


def test_extracts_event_ids_from_all_links_on_a_line(spark):
    cases = {
        "x/event/2/ x/event/03/\n/event/mobilize/4?a": "[2, 3, 4]",
        f"/EVENT/5 /event/x6 /event/{'7' * 19}": "[]",
        None: None,
    }
    assert_maps(
        spark, lambda notes: ids.extract_linked_event_ids(notes).cast("string"), cases
    )


def test_labels_show_wall_clock_time(spark):
    cases = {
        datetime(2020, 3, 5, 9, 5, 59): "Thursday, Mar 5 9:05 AM",
        datetime(2020, 2, 29, 0, 0): "Saturday, Feb 29 12:00 AM",
        datetime(2020, 2, 29, 12, 0): "Saturday, Feb 29 12:00 PM",
        datetime(2020, 3, 8, 2, 30): "Sunday, Mar 8 2:30 AM",
        None: None,
    }

    def format_label(timestamp):
        return concat(
            clock.format_day(timestamp), lit(" "), clock.format_time(timestamp)
        )

    assert_maps(spark, format_label, cases, "timestamp_ntz")


def test_weeks_begin_on_monday(spark):
    cases = {
        datetime(2020, 2, 23, 23, 59): date(2020, 2, 17),
        datetime(2020, 2, 24): date(2020, 2, 24),
    }
    assert_maps(spark, clock.week_start, cases, "timestamp_ntz")


def test_text_quota_uses_exact_arithmetic(spark):
    cases = {7: 100, 1: 14, 0: 0, -3: 0, None: 0, 2**32: 61_356_675_657}
    assert_maps(
        spark,
        lambda slots: capacity.text_quota(slots, Decimal("0.07")),
        cases,
        "bigint",
    )


@pytest.mark.parametrize(
    "category, cases",
    [
        ("community-canvass", {10: 10, 40: 25, None: 25}),
        ("debate-watch-party", {400: 100, None: 100}),
        ("town-hall", {5: 10_000, None: 10_000}),
        ("phone-bank", {0: 0, 400: 400, None: 20}),
    ],
)
def test_default_capacity(spark, category, cases):
    assert_maps(
        spark,
        lambda limit: capacity.default_capacity(lit(category), limit),
        cases,
        "int",
    )


def test_meeting_sentence(spark):
    cases = {
        "Library": "We'll meet at Library at 1 Elm St.",
        "Unnamed venue": "We'll meet at 1 Elm St.",
        "Private venue": None,
        None: None,
    }
    assert_maps(
        spark, lambda venue: wording.meeting_sentence(venue, lit("1 Elm St")), cases
    )


def test_hll_estimate_is_independent_of_order_duplicates_and_partitioning(spark):
    df = spark.range(30_000, numPartitions=1)
    variants = [df, df.orderBy(desc("id")), df.union(df), df.repartition(3)]
    estimate_expr = sketches.estimate(sketches.build_hll_sketch("id"))
    estimates = {variant_df.agg(estimate_expr).first()[0] for variant_df in variants}
    assert list(estimates) == [pytest.approx(30_000, rel=0.03)]
