"""Streaming tests with late, duplicate and replayed batches. All people and phones are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from muster.session import STATE_STORE_SETTINGS
from muster.sources.schemas import TABLE_SCHEMAS
from muster.sources.tables import read_stream
from muster.streaming.catalog import STREAM_INPUTS, build_stream_job
from muster.streaming.contacts import first_copies
from muster.streaming.texts import match_first_answers
from tests.support import (
    NOW,
    arrow_table,
    make_df,
    rows,
    make_shift,
    make_sources,
    make_allocation_tables,
)

CELL, PHONE = "+11005550100", 1005550100


class StreamHarness:
    """Writes input files for a streaming job, restarting it from its checkpoint on each run."""

    def __init__(self, spark, folder, name, **static_tables):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.sources = make_sources(spark, **static_tables)
        self.numbers, self.as_of = count(), NOW
        for table in STREAM_INPUTS[name]:
            (folder / table).mkdir()

    def job(self):
        def read_input_stream(table):
            return read_stream(self.spark, str(self.folder / table), table)

        return build_stream_job(
            self.name,
            read_input_stream,
            self.sources,
            str(self.folder / "job"),
            self.as_of,
        )

    def drop_off(self, **tables):
        for table, records in tables.items():
            file = self.folder / table / f"{next(self.numbers)}.parquet"
            pq.write_table(arrow_table(TABLE_SCHEMAS[table], records), file)

    def deliver(self, **tables):
        self.drop_off(**tables)
        return self.job().catch_up()

    def replay_last_batch(self):
        """Restart as if the job had crashed after writing its last batch but before committing it."""
        for commits_dir in self.folder.glob("job/checkpoints/*/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink()
        return self.job().catch_up()


def at(hours):
    return NOW + timedelta(hours=hours)


def make_contact(contact_id, hours=0, score=1, account=1, **overrides):
    return {
        "contact_id": contact_id,
        "actionkit_id": account,
        "support_int": score,
        "contacted_at": at(hours),
        "loaded_at": NOW,
        **overrides,
    }


def text(name, hours=0, cell=CELL):
    return {
        "table_name": name,
        "external_id": "ak_1",
        "cell": cell,
        "texted_at": at(hours),
    }


def test_ingest_deduplicates_contacts_and_quarantines_invalid_rows(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "contact_ingest")
    assert rows(harness.deliver()) == []
    student = make_contact(1, account=None, jsonid='{"student_hash": "ab"}')
    harness.deliver(contacts=[student, student, make_contact(2, account=None)])
    harness.deliver(
        contacts=[student, make_contact(3, score=9), make_contact(4, contacted_at=None)]
    )
    harness.replay_last_batch()
    reports = harness.job().reports
    assert rows(reports["landed"](), "contact_id", "student_hash") == [(1, "ab")]
    quarantine_reasons = rows(reports["quarantined"](), "contact_id", "verdict")
    assert quarantine_reasons == [(2, "no_person"), (3, "bad_score"), (4, "no_time")]


def test_skewed_contact_id_is_deduplicated_in_two_stages(spark, tmp_path):
    input_path, output_path, checkpoint_path = (
        str(tmp_path / name) for name in ("in", "out", "checkpoint")
    )
    skewed_df = spark.range(4000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 0, id) AS contact_id"
    )
    skewed_df.write.parquet(input_path)
    writer = first_copies(
        spark.readStream.schema(skewed_df.schema).parquet(input_path)
    ).writeStream
    query = writer.trigger(availableNow=True).start(
        output_path, checkpointLocation=checkpoint_path
    )
    query.awaitTermination()
    assert sorted(rows(spark.read.parquet(output_path))) == [
        (n,) for n in (0, *range(1, 4000, 2))
    ]
    state_row_counts = [
        state["numRowsTotal"] for state in query.lastProgress["stateOperators"]
    ]
    assert sorted(state_row_counts) == [2000 + 1, 2000 + 4]


def test_state_store_uses_rocksdb_without_session_config(spark, tmp_path):
    unconfigured_spark = spark.newSession()
    for setting in STATE_STORE_SETTINGS:
        unconfigured_spark.conf.unset(setting)
    StreamHarness(unconfigured_spark, tmp_path, "latest_support").deliver(
        contacts=[make_contact(1)]
    )
    assert any(tmp_path.rglob("*.changelog")) and not any(tmp_path.rglob("*.delta"))


def test_late_answer_is_included_without_overwriting_latest_score(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "latest_support")
    harness.deliver(contacts=[make_contact(2, score=2), make_contact(1, score=3)])
    latest = rows(harness.deliver(contacts=[make_contact(3, hours=-500, score=5)]))
    assert (
        latest
        == rows(harness.replay_last_batch())
        == [("ak_1", 2, NOW, 2, at(-500), True)]
    )


def test_late_contacts_are_counted_once_by_contact_date(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "daily_contacts")
    harness.deliver(contacts=[make_contact(1, hours=-24), make_contact(2)])
    daily_counts = rows(
        harness.deliver(
            contacts=[make_contact(1, hours=-24), make_contact(3, hours=-25, score=4)]
        )
    )
    assert daily_counts == [
        (date(2020, 2, 23), None, 2, 1, 1, 1),
        (date(2020, 2, 24), None, 1, 1, 0, 0),
    ]
    assert rows(harness.replay_last_batch()) == daily_counts


def test_shared_phone_is_reassigned_when_account_eligibility_changes(spark, tmp_path):
    accounts = [{"id": 1, "created_at": at(-9)}, {"id": 2, "created_at": at(-1)}]
    phones = [(PHONE, 1, None, 1), (PHONE, 2, None, 1), (PHONE, None, 7, 1)]
    harness = StreamHarness(
        spark, tmp_path, "supporter_audience", accounts=accounts, phones=phones
    )
    voter = make_contact(4, account=None, person_id=7, unique_id_flag=True)
    for batch, expected_ids in [
        ([], ["ak_2"]),
        ([make_contact(1, account=2, score=5)], ["ak_1"]),
        ([make_contact(2, account=1, score=3), voter], ["dnc_7"]),
        (
            [
                make_contact(3, account=2, score=None),
                make_contact(1, account=2, score=5),
            ],
            ["ak_2", "dnc_7"],
        ),
    ]:
        assert rows(harness.deliver(contacts=batch), "external_id") == list(
            zip(expected_ids)
        )
    assert rows(harness.replay_last_batch(), "external_id") == list(zip(expected_ids))


def test_phone_shared_by_many_accounts_is_assigned_to_latest_eligible_account(
    either, tmp_path
):
    accounts = [
        {"id": account_id, "created_at": at(-account_id)} for account_id in range(200)
    ]
    phones = [(PHONE, account_id, None, 1) for account_id in range(200)]
    harness = StreamHarness(
        either, tmp_path, "supporter_audience", accounts=accounts, phones=phones
    )
    refusals = [
        make_contact(account_id, score=5, account=account_id)
        for account_id in range(130)
    ]
    assert rows(harness.deliver(contacts=refusals), "external_id") == [("ak_130",)]
    assert rows(
        harness.deliver(contacts=[make_contact(200, account=63)]), "external_id"
    ) == [("ak_63",)]


def test_invitations_use_updated_shifts_only_after_as_of_changes(spark, tmp_path):
    tables = make_allocation_tables(
        dict.fromkeys((1, 2, 3), {1: 1, 2: 5}), {1: 1, 2: 1}
    )
    harness = StreamHarness(spark, tmp_path, "new_account_invites", **tables)

    def sign_up(account_id):
        return harness.deliver(
            accounts=[{"id": account_id, "zip": f"home{account_id}", "created_at": NOW}]
        )

    sign_up(1)
    harness.sources = make_sources(spark, **{**tables, "shifts": [make_shift(2)]})
    sign_up(2)
    harness.as_of = at(1)
    assert rows(sign_up(3), "external_id", "event_id") == [
        ("ak_1", 1),
        ("ak_2", 1),
        ("ak_3", 2),
    ]


def test_new_account_is_invited_once_within_two_weeks(spark, tmp_path):
    tables = make_allocation_tables(
        {1: {1: 1, 2: 5}, 2: {1: 1, 2: 5}, 3: {1: 1}}, {1: 1, 2: 1}
    )
    tables["shifts"] = [
        make_shift(1, starts_at=at(336)),
        make_shift(2, starts_at=at(1)),
    ]
    harness = StreamHarness(spark, tmp_path, "new_account_invites", **tables)
    accounts = [
        {"id": account_id, "zip": f"home{account_id}", "created_at": at(hours)}
        for account_id, hours in {1: 0, 2: -1, 3: 336}.items()
    ]
    harness.deliver(accounts=accounts[:1])
    harness.deliver(accounts=accounts)
    assert rows(harness.replay_last_batch(), "external_id", "event_id") == [
        ("ak_1", 1),
        ("ak_2", 2),
    ]


def test_phone_is_suppressed_until_latest_list_expires(spark, tmp_path):
    today, future_date = NOW.date(), date(2020, 3, 1)
    ledger = [
        (1, "b", "BR", NOW, future_date),
        (1, "a", "BR", NOW, future_date),
        (1, "c", "BR", NOW, today),
    ]
    harness = StreamHarness(
        spark,
        tmp_path,
        "suppression_table",
        ledger=[*ledger, (1, "c", "CL", NOW, today)],
    )
    harness.deliver(past_lists=[text("b"), text("b", cell="n/a")])
    harness.deliver(
        past_lists=[text("c"), text("a"), text("unrecorded"), text("b", cell="n/a")]
    )
    expected = [(PHONE, "BR", future_date, "a", True), (PHONE, "CL", today, "c", False)]
    assert rows(harness.replay_last_batch()) == expected
    assert rows(harness.job().reports["keyless_cells"]()) == [
        ("b", "n/a", "too_short", 2)
    ]


def test_late_row_retracts_alert(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "ask_cap_alerts")
    alerts_df = harness.deliver(
        past_lists=[text("a", 1), text("b", 2), text("b", 3), text("c", 168)]
    )
    assert rows(alerts_df) == [(PHONE, "c", at(168), 3)]
    assert (
        rows(harness.deliver(past_lists=[text("a", 0)]))
        == rows(harness.replay_last_batch())
        == []
    )


def test_followups_match_regardless_of_arrival_order(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "text_followups")
    harness.deliver(contacts=[make_contact(1, hours=0), make_contact(2, hours=48)])
    matches_df = harness.deliver(past_lists=[text("a"), text("a"), text("early", -49)])
    assert rows(matches_df, "table_name", "contact_id") == [("a", 2)]
    harness.deliver(
        contacts=[
            make_contact(4, hours=5),
            make_contact(3, hours=5),
            make_contact(5, 1, score=None),
        ]
    )
    assert rows(harness.replay_last_batch()) == [("a", "ak_1", NOW, 3, at(5), 1)]


def test_match_first_answers_agrees_with_brute_force_search(spark):
    rng = random.Random(1)
    day_before_dst = datetime(2020, 3, 7)

    def random_timestamp():
        day = rng.choice([0, 1, 3, 6])
        second = rng.choice([0, 1, 9000, 12_000, 12_600, 86_399])
        return day_before_dst + timedelta(day, second, rng.choice([0, 1, 999_999]))

    def random_external_id():
        return rng.choice(["shared", f"ak_{rng.randrange(30)}"])

    texts = [
        (random_external_id(), random_timestamp(), rng.choice("ab"), None, None)
        for _ in range(500)
    ]
    answers = [
        (random_external_id(), random_timestamp(), None, contact_id, rng.randint(1, 5))
        for contact_id in range(300)
    ]
    expected = set()
    for external_id, sent_at, name, *_ in texts:
        person_answers = [
            (answered_at, *answer)
            for respondent_id, answered_at, _, *answer in answers
            if respondent_id == external_id
        ]
        if answers_in_window := [
            answer
            for answer in person_answers
            if sent_at < answer[0] <= sent_at + timedelta(2)
        ]:
            answered_at, contact_id, score = min(answers_in_window)
            expected.add((name, external_id, sent_at, contact_id, answered_at, score))

    schema = (
        "external_id string, at timestamp_ntz, table_name string, "
        "contact_id bigint, support_int int"
    )
    assert rows(
        match_first_answers(make_df(spark, schema, texts + answers * 2))
    ) == sorted(expected)


def test_batch_preserves_matches_with_answers_outside_scanned_dates(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "text_followups")
    harness.deliver(
        past_lists=[text("a", 48)],
        contacts=[make_contact(1, hours=72), make_contact(2, hours=96)],
    )
    matches_df = harness.deliver(
        contacts=[make_contact(3, hours=0), make_contact(4, hours=144)]
    )
    assert rows(matches_df, "contact_id") == [(1,)]


def scanned_bytes_fraction(harness, **tables):
    """Process the input and return the fraction of the job's stored bytes in the files it scans."""
    file_sizes = {
        file: file.stat().st_size for file in harness.folder.glob("job/**/*.parquet")
    }
    scanned_files = set()
    original_write = DataFrameWriter.parquet

    def track_inputs_and_write(writer, path):
        scanned_files.update(
            Path(file.removeprefix("file://")) for file in writer._df.inputFiles()
        )
        original_write(writer, path)

    harness.drop_off(**tables)
    with patch.object(DataFrameWriter, "parquet", track_inputs_and_write):
        harness.job().catch_up()
    return sum(file_sizes.get(file, 0) for file in scanned_files) / sum(
        file_sizes.values()
    )


def test_single_day_of_answers_prunes_stored_partitions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "text_followups")
    harness.deliver(contacts=[make_contact(n, -24 * n) for n in range(30)])
    assert (
        0 < scanned_bytes_fraction(harness, contacts=[make_contact(30, -700)]) <= 1 / 8
    )


def test_small_ask_batch_scans_no_stored_files(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "ask_cap_alerts")
    harness.deliver(
        past_lists=[
            text(name, cell=str(PHONE + n)) for name in "ab" for n in range(900)
        ]
    )
    assert (
        scanned_bytes_fraction(
            harness, past_lists=[text("c", 1, str(PHONE + n)) for n in range(100)]
        )
        == 0
    )
    assert rows(harness.job().read()) == [
        (PHONE + n, "c", at(1), 3) for n in range(100)
    ]


def test_small_contact_batch_prunes_audience_partitions(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        "supporter_audience",
        **make_allocation_tables(dict.fromkeys(range(60_000), {}), {}),
    )
    harness.deliver(contacts=[make_contact(n, account=n) for n in range(30_000)])
    refusals = [make_contact(n, score=5, account=n) for n in range(29_950, 30_050)]
    assert 0 < scanned_bytes_fraction(harness, contacts=refusals) <= 1 / 7
    assert harness.job().read().count() == 60_000 - 50


def test_small_account_batch_prunes_phone_and_offer_partitions(spark, tmp_path):
    tables = make_allocation_tables(dict.fromkeys(range(60_000), {1: 1}), {1: 1})
    harness = StreamHarness(spark, tmp_path, "new_account_invites", **tables)
    harness.deliver()
    accounts = [{"id": n, "zip": f"home{n}", "created_at": NOW} for n in range(100)]
    num_partitions = 2 * math.isqrt(60_000)
    assert (
        0
        < scanned_bytes_fraction(harness, accounts=accounts)
        <= len(accounts) / num_partitions
    )
    assert harness.job().read().count() == 100


def test_skewed_account_adds_no_shuffle_after_join(strained, capsys):
    schema = (
        "external_id string, at timestamp_ntz, table_name string, "
        "contact_id bigint, support_int int"
    )
    sent_texts = [("shared", NOW + timedelta(hours=n)) for n in range(60)]
    sent_texts += [("ak_1", NOW), ("ak_2", NOW)]
    answer_delay = timedelta(minutes=1)
    timeline = [
        (external_id, sent_at, "a", None, None) for external_id, sent_at in sent_texts
    ] * 2
    timeline += [
        (external_id, sent_at + answer_delay * n, None, n, 1)
        for external_id, sent_at in sent_texts
        for n in (1, 2)
    ]
    people_df = make_df(strained, "external_id string", [("shared",), ("ak_1",)])
    matches_df = match_first_answers(make_df(strained, schema, timeline), people_df)
    matches_df.explain()
    assert "Exchange" not in capsys.readouterr().out.split("SortMergeJoin")[0]
    assert rows(matches_df) == sorted(
        ("a", external_id, sent_at, 1, sent_at + answer_delay, 1)
        for external_id, sent_at in sent_texts[:-1]
    )
