"""Pull, review, approve, correct and export texting lists; run reports and streams."""

from __future__ import annotations

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from muster import jobs
from muster.errors import EmptyPull, InvalidSetting, MusterError
from muster.operators.audiences import members
from muster.operators.shifts import SELECTION_KEY, get_signup_requests
from muster.plans import exports, uploads
from muster.plans.cascade import run_cascade
from muster.plans.corrections import Correction, correct
from muster.plans.drafts import REVIEW_SHEET, Draft, prepare
from muster.plans.pull import Pull
from muster.plans.schedule import run_schedule
from muster.plans.settlements import Settlement
from muster.plans.spec import PullSpec, ScheduleSpec, StatewideSpec
from muster.plans.statewide import publish_statewide
from muster.plans.withdrawals import withdraw_from_store
from muster.reports.lists import copy_review
from muster.session import build_session
from muster.settings import DEFAULT_SEED, moment
from muster.sources.tables import Sources, read_stream
from muster.storage.lists import ListStore
from muster.storage.scratch import release_scratch
from muster.storage.snapshots import StoredTable
from muster.streaming.catalog import STREAM_INPUTS, build_stream_job

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("muster").setLevel(logging.INFO)
    if args.command == "jobs":
        for name, job in jobs.catalog().items():
            print(f"{name:30}{inspect.getdoc(job)}")
        return 0

    spark = build_session()
    try:
        args.handler(spark, args)
    except MusterError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    finally:
        release_scratch(spark)
    return 0


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Subcommands set a ``handler`` that takes a session and parsed args."""
    data_parser, store_parser, as_of_parser, archive_parser = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    data_parser.add_argument("--data", required=True, help="folder of the input tables")
    store_parser.add_argument(
        "--store", required=True, help="folder of the lists and the ledger"
    )
    as_of_parser.add_argument(
        "--as-of", type=moment, help="wall-clock time of the run (default: now)"
    )
    archive_parser.add_argument(
        "--archive", help="folder to which replaced CSV exports move"
    )

    parser = ArgumentParser(prog="muster", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("jobs", help="List the ready-made jobs.")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(handler=handler)
        return subparser

    run_parser = add_command("run", _run, data_parser, archive_parser)
    run_parser.add_argument("job", choices=jobs.catalog(), metavar="job")
    run_parser.add_argument(
        "--output", help="folder for the result and whatever else the job stores"
    )

    requests_parser = add_command("requests", _handle_requests, data_parser)
    requests_parser.add_argument("job_ids", type=int, nargs="+", metavar="job_id")

    pull_parser = add_command(
        "pull", _handle_pull, data_parser, store_parser, as_of_parser
    )
    pull_parser.add_argument(
        "spec", type=Path, help="JSON file with the fields of PullSpec"
    )
    pull_parser.add_argument("--members", help="Parquet table of a supplied audience")
    mode_group = pull_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--dry-run", action="store_true", help="store the reports, publish nothing"
    )
    mode_group.add_argument(
        "--hold", action="store_true", help="store a draft, to be approved later"
    )

    approve_parser = add_command("approve", _handle_approve, store_parser)
    approve_parser.add_argument("name")
    approve_parser.add_argument(
        "--draft", help="the id of the reviewed draft; a newer one is refused"
    )

    add_command("ledger", _handle_ledger, store_parser)

    cascade_parser = add_command("cascade", _handle_cascade, data_parser, store_parser)
    cascade_parser.add_argument(
        "specs", type=Path, help="JSON list of pulls, the most important first"
    )
    cascade_parser.add_argument(
        "--as-of", type=moment, required=True, help="repeat it to resume a run"
    )
    cascade_parser.add_argument(
        "--afresh", action="store_true", help="pull finished lists again"
    )

    schedule_parser = add_command(
        "schedule", _handle_schedule, data_parser, store_parser
    )
    schedule_parser.add_argument(
        "spec", type=Path, help="JSON file with the fields of ScheduleSpec"
    )

    statewide_parser = add_command(
        "statewide", _handle_statewide, data_parser, store_parser, as_of_parser
    )
    statewide_parser.add_argument(
        "spec", type=Path, help="JSON file with the fields of StatewideSpec"
    )
    statewide_parser.add_argument(
        "--members", help="Parquet table of a supplied audience"
    )

    add_command("review", _handle_review, data_parser, store_parser).add_argument(
        "name"
    )

    correct_parser = add_command("correct", _handle_correct, store_parser)
    correct_parser.add_argument("name")
    correct_parser.add_argument("--set", nargs=2, metavar=("COLUMN", "VALUE"))
    correct_parser.add_argument(
        "--containing", help="set it only where the column holds this, in any case"
    )
    correct_parser.add_argument(
        "--within", metavar="COLUMN", help="look for that in this column instead"
    )
    correct_parser.add_argument(
        "--rebuild-sentence", action="store_true", help="reword where to meet"
    )

    withdraw_parser = add_command(
        "withdraw", _handle_withdraw, data_parser, store_parser
    )
    withdraw_parser.add_argument(
        "names", nargs="*", metavar="name", help="default: all stored lists"
    )
    withdraw_parser.add_argument(
        "--exclusions", nargs="+", default=[], help="lists of barred phones"
    )
    withdraw_parser.add_argument(
        "--containing", help="also every list with this text in its name"
    )

    settle_parser = add_command(
        "settle", _handle_settle, data_parser, store_parser, as_of_parser
    )
    settle_parser.add_argument(
        "--dry-run", action="store_true", help="only show the double bookings"
    )

    export_parser = add_command(
        "export", _handle_export, data_parser, store_parser, archive_parser
    )
    export_parser.add_argument("name")
    export_parser.add_argument("--by", choices=uploads.SPLIT_MODES, default="list")
    export_parser.add_argument(
        "--cuts", type=int, nargs="*", default=[], help="days that begin a batch"
    )
    export_parser.add_argument(
        "--limit", type=int, default=exports.UPLOAD_LIMIT, help="bytes per file"
    )
    export_parser.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="decides the rows' order"
    )

    refresh_parser = add_command("refresh", _handle_refresh, data_parser, store_parser)
    refresh_parser.add_argument(
        "names", nargs="*", metavar="name", help="default: all exported lists"
    )
    refresh_parser.add_argument(
        "--dry-run", action="store_true", help="only name the outdated exports"
    )

    add_command(
        "import-exclusions", _handle_import_exclusions, store_parser
    ).add_argument("files")

    stream_parser = add_command("stream", _handle_stream, data_parser, as_of_parser)
    stream_parser.add_argument("name", choices=STREAM_INPUTS)
    stream_parser.add_argument(
        "--arrivals", required=True, help="has a subfolder per streamed table"
    )
    stream_parser.add_argument(
        "--output", required=True, help="folder for the table and checkpoints"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made job."""
    job = jobs.catalog()[args.job]
    option_names = inspect.signature(job).parameters.keys() & {"output", "archive"}
    result_df = job(
        spark, args.data, **{name: getattr(args, name) for name in option_names}
    )
    if args.output:
        result_df = StoredTable(spark, f"{args.output}/results/{args.job}").write(
            result_df
        )
    _show_table(args.job, result_df)


def _handle_requests(spark: SparkSession, args: Namespace) -> None:
    """Show the sign-up requests of the given jobs for review before a pull."""
    requests_df = get_signup_requests(
        Sources.from_folder(spark, args.data).job_requests, args.job_ids
    )
    print(*requests_df.columns, sep="\t")
    for request in requests_df.orderBy("job_id", "request_id").toLocalIterator():
        print(*request, sep="\t")


def _handle_pull(spark: SparkSession, args: Namespace) -> None:
    """Show the selected shifts, assign recipients, and publish the list or hold it for review."""
    spec = PullSpec.of(_with_run_time(_read_json(args.spec), args))
    audience_df = members(spark.read.parquet(args.members)) if args.members else None
    pull = Pull(*_open_sources_and_store(spark, args), spec, audience=audience_df)
    _show_table(
        "Selected shifts", pull.store_selection().orderBy("starts_at", *SELECTION_KEY)
    )
    if args.hold:
        draft = prepare(pull)
        _show_reports({topic: draft.report(topic) for topic in draft.topics})
        if draft.obstacle:
            raise EmptyPull(draft.obstacle)
        print(
            f"To publish it: muster approve {spec.name} --store {args.store} --draft {draft.id}"
        )
        return

    pull.check()
    if args.dry_run:
        reports = {}
        for topic, report_df in {
            REVIEW_SHEET: pull.review_sheet,
            **pull.reports(),
        }.items():
            report_table = pull.store.report(spec.name, f"dry_run/{topic}")
            reports[topic] = report_table.write(report_df)
            print(f"The whole report on {topic} is in {report_table.location()}.")
        _show_reports(reports)
    else:
        review_df = pull.store.report(spec.name, REVIEW_SHEET).write(pull.review_sheet)
        _show_reports({REVIEW_SHEET: review_df, **pull.reports()})
        print(f"Published {spec.name} with {pull.publish().count()} rows.")
        if not (missed_lists_df := pull.missed_lists()).isEmpty():
            _show_table(
                "Warning: run 'muster settle', as these lists were recorded meanwhile",
                missed_lists_df,
            )
        _warn_outdated_exports(pull.store, [spec.name])


def _show_reports(reports: dict[str, DataFrame]) -> None:
    if "excluded_lists" in reports:
        _show_table("Excluded lists", reports["excluded_lists"])
    coverage_sort_columns = ("sufficient_phones_all", "event_date", "event_id")
    _show_table("Coverage", reports["coverage"].orderBy(*coverage_sort_columns))
    unassigned_shifts_df = reports[REVIEW_SHEET].filter("listed = 0")
    _show_table(
        "Shifts that get nobody",
        unassigned_shifts_df.orderBy("candidates", "starts_at", *SELECTION_KEY),
    )


def _handle_approve(spark: SparkSession, args: Namespace) -> None:
    """Publish a list that was pulled with --hold, exactly as it was reviewed."""
    draft = Draft(ListStore(spark, args.store), args.name, args.draft)
    if not (overlaps_df := draft.overlaps()).isEmpty():
        _show_table(
            "Warning: these active lists have some of its phones too", overlaps_df
        )
    print(f"Published {args.name} with {draft.approve().count()} rows.")
    _warn_outdated_exports(draft.store, [args.name])


def _handle_ledger(spark: SparkSession, args: Namespace) -> None:
    """Show the lists recorded in a store, most recent first."""
    ledger_df = ListStore(spark, args.store).ledger()
    _show_table(
        "Ledger", ledger_df.orderBy(desc("created_at"), "table_name", "job_id", "state")
    )


def _handle_cascade(spark: SparkSession, args: Namespace) -> None:
    """Publish several pulls in priority order, excluding recipients of earlier pulls from each."""
    specs = [
        PullSpec.of(_with_run_time(raw_spec, args))
        for raw_spec in _read_json(args.specs)
    ]
    sources, store = _open_sources_and_store(spark, args)
    published = run_cascade(sources, store, specs, resume=not args.afresh)
    print(f"Published {', '.join(published) or 'nothing'}.")
    _warn_outdated_exports(store, published)


def _handle_schedule(spark: SparkSession, args: Namespace) -> None:
    """Publish one pull per scheduled day, subject to a weekly frequency cap."""
    sources, store = _open_sources_and_store(spark, args)
    published = run_schedule(sources, store, ScheduleSpec.of(_read_json(args.spec)))
    print(f"Published {', '.join(published) or 'nothing'}.")
    _warn_outdated_exports(store, published)


def _handle_statewide(spark: SparkSession, args: Namespace) -> None:
    """Publish a list with one message for everyone in the given states."""
    spec = StatewideSpec.of(_with_run_time(_read_json(args.spec), args))
    audience_df = spark.read.parquet(args.members) if args.members else None
    sources, store = _open_sources_and_store(spark, args)
    published_df = publish_statewide(sources, store, spec, audience_df)
    print(f"Published {spec.name} with {published_df.count()} rows.")
    _warn_outdated_exports(store, [spec.name])


def _handle_review(spark: SparkSession, args: Namespace) -> None:
    """Show a published list's row count, a sample row and its message variants."""
    sources, store = _open_sources_and_store(spark, args)
    list_df = store.table(args.name).read()
    print(f"{args.name} has {list_df.count()} rows.")
    list_df.show(1, truncate=False, vertical=True)
    if "ak_event_id" in list_df.columns:
        dated_df = exports.with_event_dates(
            exports.as_list_rows(list_df, args.name), sources.shifts
        )
        _show_table("Wordings", copy_review(dated_df))


def _handle_correct(spark: SparkSession, args: Namespace) -> None:
    """Update the message text of a published list."""
    corrections = []
    if args.within and not args.containing:
        raise InvalidSetting("--within needs --containing")
    if args.set and args.containing:
        column, value = args.set
        corrections.append(
            Correction.where_containing(column, args.containing, value, args.within)
        )
    elif args.set:
        corrections.append(Correction(*args.set))
    if args.rebuild_sentence:
        corrections.append(Correction.rebuild_sentence())
    if not corrections:
        raise InvalidSetting("give --set, --rebuild-sentence or both")
    store = ListStore(spark, args.store)
    correct(store.table(args.name), corrections)
    _warn_outdated_exports(store, [args.name])


def _handle_withdraw(spark: SparkSession, args: Namespace) -> None:
    """Remove phone numbers on exclusion lists from stored lists, unless already texted."""
    if not (args.exclusions or args.containing):
        raise InvalidSetting("give --exclusions, --containing or both")
    _, store = _open_sources_and_store(spark, args)
    exclusion_lists = store.named_lists(args.exclusions)
    if args.containing:
        exclusion_lists = exclusion_lists.union(
            store.known_lists(col("table_name").contains(args.containing))
        )
    _show_table("Cells that bar nobody", store.keyless_cells(exclusion_lists))
    _show_table(
        "Lists",
        withdraw_from_store(store, exclusion_lists, args.names or None).orderBy(
            "table_name"
        ),
    )
    _warn_outdated_exports(store, args.names or None)


def _handle_settle(spark: SparkSession, args: Namespace) -> None:
    """Remove phones duplicated by concurrent pulls from the later list, unless already texted."""
    _, store = _open_sources_and_store(spark, args)
    settlement = Settlement(store, args.as_of or datetime.now())
    _show_table("Double bookings", settlement.report().orderBy("table_name", "kept_by"))
    if not args.dry_run:
        _show_table("Lists", settlement.apply().orderBy("table_name"))
        _warn_outdated_exports(store)


def _handle_export(spark: SparkSession, args: Namespace) -> None:
    """Export a published list as CSV, optionally split by city, event day or file size."""
    spec = uploads.ExportSpec(args.by, args.cuts, args.limit, args.seed, args.archive)
    _show_upload(
        args.name,
        uploads.export_list(*_open_sources_and_store(spark, args), args.name, spec),
    )


def _handle_refresh(spark: SparkSession, args: Namespace) -> None:
    """Re-export lists that have changed since their last export, using the same settings."""
    (sources, store), names = _open_sources_and_store(spark, args), args.names or None
    if not args.dry_run:
        for name, upload in uploads.refresh_exports(sources, store, names).items():
            _show_upload(name, upload)
    print(
        f"Outdated exports: {', '.join(uploads.outdated_exports(store, names)) or 'none'}."
    )


def _show_upload(name: str, upload: uploads.Upload) -> None:
    if upload.undated is not None:
        _show_table("Left out for lack of a date", upload.undated)
    _show_table(f"Files of {name}", exports.summarize_exported_files(upload.rows))


def _warn_outdated_exports(
    store: ListStore, names: Sequence[str] | None = None
) -> None:
    if outdated := uploads.outdated_exports(store, names):
        print(f"Warning: run 'muster refresh' before sending {', '.join(outdated)}.")


def _handle_import_exclusions(spark: SparkSession, args: Namespace) -> None:
    """Import exclusion lists from CSV files with table_name and cell columns."""
    _show_table(
        "Imported lists", ListStore(spark, args.store).imported.import_files(args.files)
    )


def _handle_stream(spark: SparkSession, args: Namespace) -> None:
    """Update a streaming table, either once or continuously at a fixed interval."""
    job = build_stream_job(
        args.name,
        lambda table: read_stream(spark, f"{args.arrivals}/{table}", table),
        Sources.from_folder(spark, args.data),
        args.output,
        args.as_of or datetime.now(),
    )
    if args.every:
        job.start(processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        _show_table(args.name, job.catch_up())


def _open_sources_and_store(
    spark: SparkSession, args: Namespace
) -> tuple[Sources, ListStore]:
    sources = Sources.from_folder(spark, args.data)
    return sources, ListStore(spark, args.store, history=sources)


def _read_json(path: Path) -> Any:
    try:
        return json.loads(path.read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise InvalidSetting(f"cannot read {path}: {error}") from None


def _with_run_time(raw_spec: Any, args: Namespace) -> dict[str, Any]:
    """Return the spec with ``as_of`` set. Precedence: ``--as-of``, the spec, the current time."""
    if not isinstance(raw_spec, dict):
        raise InvalidSetting(f"a spec is a JSON object, not {raw_spec!r}")
    return {**raw_spec, "as_of": args.as_of or raw_spec.get("as_of") or datetime.now()}


def _show_table(title: str, df: DataFrame) -> None:
    print(f"{title}:")
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
