"""CLI for scheduled and manual runs: ``python -m matchlake COMMAND --root FOLDER``."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchlake import labels
from matchlake.operators import audit
from matchlake.plans import (
    backfills,
    controls,
    increments,
    layers,
    loads,
    publishing,
    retention,
    workflow,
)
from matchlake.plans.lake import Lake
from matchlake.session import build_session
from matchlake.sources import landing, match_feed

LOAD_COMMANDS = ("ingest", "seasons", "load-feed", "merge-feed", "load-csv")
MAINTENANCE_COMMANDS = ("update", "unknown-fields", "fill-gaps", "purge")
REPORT_COMMANDS = ("reconcile", "dashboard", "history")
COMMANDS = (
    "refresh",
    *workflow.STAGES,
    *LOAD_COMMANDS,
    *MAINTENANCE_COMMANDS,
    *REPORT_COMMANDS,
)

# A command exits with code 1 if any row of its report matches its filter.
_FINDING_FILTERS = {
    "health-check": f"status != '{labels.HEALTHY}'",
    "reconcile": "NOT passed",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its report, and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "purge" and args.keep_from is None:
        parser.error("purge needs --keep-from")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("matchlake").setLevel(logging.INFO)
    spark = build_session(f"matchlake-{args.command}")
    report = _run_command(Lake(spark, args.root, args.format, args.by_season), args)
    report.show(truncate=80)
    finding_filter = _FINDING_FILTERS.get(args.command)
    return 1 if finding_filter and not report.filter(finding_filter).isEmpty() else 0


def _run_command(lake: Lake, args: argparse.Namespace) -> DataFrame:
    match args.command:
        case "refresh":
            records = workflow.refresh(lake, args.execution_id)
            return records.select(
                "execution_id", "stage", "status", "records_processed"
            )
        case "ingest":
            return workflow.run_ingest(lake, args.execution_id)
        case "seasons":
            return workflow.row_count_report(
                lake, layers.refresh_seasons(lake, args.seasons)
            )
        case "load-feed":
            lines = match_feed.read_lines(lake.spark, lake.folder("feed_inbox"))
            return loads.load_feed(lake, lines).selectExpr("count(*) AS matches")
        case "merge-feed":
            if not loads.current_results_table(lake).exists():
                loads.seed_results(lake, lake.table("fact_match").read())
            loads.merge_feed(
                lake, match_feed.read_lines(lake.spark, lake.folder("feed_inbox"))
            )
            return loads.current_results_table(lake).read().groupBy("action").count()
        case "load-csv":
            lines = landing.read_numbered_lines(lake.spark, lake.folder("csv_inbox"))
            return loads.load_flat_files(lake, lines)["matches"].selectExpr(
                "count(*) AS matches"
            )
        case "update":
            return increments.update_layers(lake)
        case "unknown-fields":
            return (
                backfills.recover_unknown_fields(lake)
                .groupBy("path", "json_type")
                .count()
            )
        case "fill-gaps":
            lines = landing.read_numbered_lines(lake.spark, lake.folder("csv_inbox"))
            return (
                backfills.fill_detail_gaps(lake, lines)
                .groupBy("kind", "source")
                .count()
            )
        case "purge":
            retention.purge_names(lake, args.keep_from)
            return controls.retention_control_totals(lake)
        case "reconcile":
            return controls.reconcile_layers(lake)
        case "dashboard":
            return publishing.export_dashboard(lake).groupBy("panel").count()
        case "history":
            return audit.audit_history(lake.audit.read())
        case stage:
            return workflow.run_task(stage, lake, args.schema, args.execution_id)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "matchlake", description="Run a task of the match lakehouse."
    )
    parser.add_argument(
        "command",
        choices=COMMANDS,
        help="refresh runs bronze, silver and gold; security needs MASKING_SALT to be set",
    )
    parser.add_argument(
        "--root", required=True, help="the lake; files land in ROOT/landing"
    )
    parser.add_argument(
        "--schema", default="matchlake", help="[catalog.]schema to publish in"
    )
    parser.add_argument("--execution-id", help="the run to start, join or resume")
    parser.add_argument("--format", default="parquet", help="file format of the tables")
    parser.add_argument(
        "--by-season", action="store_true", help="partition the facts by season"
    )
    parser.add_argument(
        "--seasons", type=int, nargs="+", default=[], help="seasons to rebuild"
    )
    parser.add_argument(
        "--keep-from", type=int, help="first season whose names purge leaves"
    )
    return parser


if __name__ == "__main__":
    sys.exit(main())
