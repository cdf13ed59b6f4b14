"""Run a refresh, or a single refresh step, as a Spark application: ``python -m farehouse --help``.

Exits with status 1 if the run fails, so any scheduler can chain the steps.
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from farehouse.errors import FarehouseError
from farehouse.refresh import job, publishing
from farehouse.refresh.steps import STEPS
from farehouse.refresh.warehouse import MART_MODES, Run, Warehouse
from farehouse.sources.delivery import Delivery
from farehouse.sources.run_log import REQUEST

LAYOUTS = {
    "files": Delivery.from_files,
    "tables": Delivery.first,
    "next-tables": Delivery.following,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command, print its summary as JSON and return the exit status."""
    args = _parse(argv)
    spark = SparkSession.builder.appName(f"farehouse {args.command}").getOrCreate()
    try:
        run = _run_pipeline(spark, args)
    except FarehouseError as error:
        print(f"run {args.run_id}: {error}", file=sys.stderr)
        return 1
    print(json.dumps(job.summary(run)))
    return 0


def _parse(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="farehouse", description="Refresh the booking mart from a delivery."
    )
    parser.add_argument("command", choices=["run-all", "resume", *STEPS, "publish"])
    parser.add_argument("--root", required=True, help="folder or URI of the warehouse")
    parser.add_argument("--run-id", help="default for a new run: the current UTC time")
    new_run_group = parser.add_argument_group(
        "for a new run; later steps take these from its log"
    )
    new_run_group.add_argument("--sources", help="folder or URI of the delivery")
    new_run_group.add_argument(
        "--layout",
        choices=LAYOUTS,
        default="files",
        help="how the sources are named in that folder",
    )
    new_run_group.add_argument("--mart-mode", choices=MART_MODES, default="replace")
    new_run_group.add_argument(
        "--mart-grain",
        choices=["day", "month"],
        default="month",
        help="size of mart partitions",
    )
    new_run_group.add_argument(
        "--search-buckets", type=int, help="bucket the clean searches by request id"
    )
    new_run_group.add_argument(
        "--lenient", action="store_true", help="leave the quality rules pending"
    )
    args = parser.parse_args(argv)
    if not args.sources and (args.command == "run-all" or not args.run_id):
        parser.error("a new run needs --sources, and continuing one needs --run-id")
    args.run_id = args.run_id or f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}"
    return args


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> Run:
    if args.command == "resume":
        return job.resume(spark, args.root, args.run_id)
    warehouse = Warehouse(spark, args.root, args.mart_grain, args.search_buckets)
    has_started = REQUEST in warehouse.log(args.run_id).positions()
    if args.command == "run-all" or (args.sources and not has_started):
        delivery = LAYOUTS[args.layout](spark, args.sources)
        run = Run.begin(
            warehouse, args.run_id, delivery, not args.lenient, args.mart_mode
        )
    else:
        run = Run.reopen(spark, args.root, args.run_id)
    if args.command == "publish":
        publishing.publish(run.warehouse)
    else:
        STEPS.get(args.command, job.finish)(run)
    return run


if __name__ == "__main__":
    sys.exit(main())
