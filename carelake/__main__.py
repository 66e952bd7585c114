"""Command-line entry point. Run ``python -m carelake --help`` for usage."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame

from carelake.functions.frames import union_all
from carelake.functions.times import now
from carelake.plans import (
    analysis,
    compliance,
    current_versions,
    extraction,
    lake_load,
    note_index,
    note_intake,
    notifications,
    precedent_search,
    reconciliation,
    reviews,
    workflow,
)
from carelake.queries.catalog import all_queries
from carelake.session import build_session
from carelake.sources import registry
from carelake.sources.inputs import read_lines, read_table
from carelake.storage.scratch import materialize, scratch_scope
from carelake.storage.tables import Table
from carelake.storage.workspace import Workspace
from carelake.streaming import hl7_feed, live_quality, review_deadlines, run_progress
from carelake.streaming.increments import StreamOptions


@dataclass(frozen=True)
class Jobs:
    """Schedulable batch jobs. Each public method is a CLI subcommand, and its docstring is the help text."""

    input_dir: str
    out: Workspace
    as_of: datetime
    database: str | None

    def run_batches(self) -> None:
        """run every waiting batch from its source to its route"""
        outcomes = workflow.run_waiting_batches(
            self.out.spark,
            self.input_dir,
            self.out.root.path,
            self.as_of,
            database=self.database,
        )
        outcomes.groupBy("outcome").count().orderBy("outcome").show()

    def reconcile(self) -> None:
        """compare the extracted records with the processed zone and the lake; fail if any differ"""
        mismatches = materialize(
            reconciliation.reconcile(self.out).where("NOT balanced")
        )
        if count := mismatches.count():
            mismatches.show(truncate=False)
            raise SystemExit(f"The records of {count} batches and types do not add up.")

    def extract(self) -> None:
        """run each extractor and the source merge on its own, without gates"""
        extraction.extract_all(self.input_dir, self.out, self.as_of)

    def load_lake(self) -> None:
        """load the landed lines into the lake, without the analyses"""
        lines = read_lines(self.out.spark, self.input_dir)
        lake_load.load_raw_zone(
            lines, self._tenants(), self.out, self.as_of, self.database
        )

    def register_lake(self) -> None:
        """create or update the lake's SQL database, and one for each tenant"""
        print(self.out.lake.register(self.database, self.out.lake.tenant_ids()))

    def compact_lake(self) -> None:
        """merge the small files that the loads have left"""
        lake_load.compact_lake(self.out).groupBy("table_name").sum(
            "files_before", "files_after"
        ).show()

    def compact_tables(self) -> None:
        """merge the small files and folders of all other output tables"""
        for table in vars(self.out).values():
            if isinstance(table, Table) and table is not self.out.lake:
                table.compact()

    def upsert_versions(self) -> None:
        """bring the current version of every resource up to date"""
        current_versions.upsert_pending_days(
            read_lines(self.out.spark, self.input_dir), self.out
        )

    def close_reviews(self) -> None:
        """apply decisions, escalate missed deadlines and update the portal's statuses"""
        tasks = self._table("review_tasks")
        decisions = self._table("review_decisions")
        reviews.close_queued_reviews(decisions, self.out, self.as_of, self._tenants())
        states = reviews.close_reviews(
            tasks, decisions, self.out, self.as_of, self._tenants()
        )
        all_tasks = union_all(tasks, self.out.review_queue.read())
        reviews.merge_statuses(
            self._table("ingest_batches"), all_tasks, decisions, self.out
        )
        states.groupBy("state").count().orderBy("state").show()

    def fill_outbox(self) -> None:
        """add the notices that are due to the outbox"""
        notifications.fill_outbox(self.input_dir, self.out, self.as_of)

    def expire_dashboard(self) -> None:
        """remove dashboard rows and latest metrics that have expired"""
        analysis.remove_expired(self.out, self.as_of)

    def archive_audit(self) -> None:
        """archive a compliance record per run, and apply retention to the stored events"""
        compliance.store_events(self._table("audit_log"), self.out)
        compliance.archive_from_trail(self._table("ingest_batches"), self.out)
        compliance.sweep(self.out, self.as_of)

    def index_notes(self) -> None:
        """take the clinical notes through the tenant gate into each tenant's search index"""
        notes = self._table("clinical_notes")
        terminology = self._table("terminology")
        note_intake.take_in_by_quarter(
            notes, terminology, self._tenants(), self.out, self.as_of
        )

    def search_notes(self) -> None:
        """answer the reviewers' questions from the index, with masked passages"""
        questions = self._table("note_questions")
        answers = note_index.search_index(questions, self.out, self.as_of)
        self.out.answers.replace(answers, questions.select("tenant_id", "question_id"))

    def find_precedents(self) -> None:
        """match each open claim to similar past denials and to its patient's notes"""
        history = self._table("claim_history")
        notes = self._table("clinical_notes")
        precedent_search.find_precedents(history, notes, self.out, self.as_of)

    def _table(self, name: str) -> DataFrame:
        return read_table(self.out.spark, self.input_dir, name)

    def _tenants(self) -> DataFrame:
        return registry.parse_tenants(self._table("tenant_registry"))


# Maps each stream name to its start function and the tables whose landing directories it reads.
STREAMS: dict[str, tuple[Callable, list[str]]] = {
    "hl7": (hl7_feed.ingest_hl7, ["hl7_messages"]),
    "quality": (live_quality.follow_quality, ["resource_lines"]),
    "reviews": (review_deadlines.watch_reviews, ["review_tasks", "review_decisions"]),
    "progress": (run_progress.follow_runs, ["audit_log"]),
}


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="carelake", description="Multi-tenant health data processing on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, summary: str, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--input", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", required=needs_output, help="the output folder"
        )
        return subparser

    for name, job in vars(Jobs).items():
        if not name.startswith("_"):
            job_cmd = add_command(name.replace("_", "-"), job.__doc__)
            job_cmd.add_argument(
                "--as-of",
                type=datetime.fromisoformat,
                default=now(),
                help="the clock (default: now)",
            )
            job_cmd.add_argument(
                "--database",
                help="the lake's SQL database (default: named after the output folder)",
            )
            job_cmd.add_argument(
                "--index-key-file",
                type=Path,
                help="a file with the secret key of the note index",
            )
            job_cmd.set_defaults(job=job)

    stream_cmd = add_command(
        "stream", "follow the Parquet files that land in <input>/<table>/"
    )
    stream_cmd.add_argument("name", choices=STREAMS)
    stream_cmd.add_argument(
        "--interval",
        help='keep running, as in "1 minute"; by default stop once caught up',
    )

    query_cmd = add_command(
        "query",
        "show a ready-made query, or write it as Parquet to a new folder",
        needs_output=False,
    )
    query_cmd.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    spark = build_session()
    with scratch_scope():
        if args.command == "query":
            result = all_queries()[args.name](spark, args.input)
            if args.output:
                result.write.parquet(args.output)
            else:
                result.show()
        elif args.command == "stream":
            start_stream, tables = STREAMS[args.name]
            landing_dirs = (f"{args.input}/{table}" for table in tables)
            start_stream(
                *landing_dirs,
                Workspace(spark, args.output),
                StreamOptions(interval=args.interval),
            ).awaitTermination()
        else:
            workspace = Workspace(
                spark,
                args.output,
                args.index_key_file and args.index_key_file.read_bytes(),
            )
            args.job(Jobs(args.input, workspace, args.as_of, args.database))


if __name__ == "__main__":
    main()
