"""Command-line interface: `claimloom <job> <config.json>`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from claimloom import commands
from claimloom.config import Config
from claimloom.session import build_session

log = logging.getLogger("claimloom")


def get_jobs() -> dict[str, Callable[[Config], object]]:
    """Return the public functions of `commands`, keyed by subcommand name."""
    return {
        name.replace("_", "-"): job
        for name, job in vars(commands).items()
        if inspect.isfunction(job)
        and job.__module__ == commands.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code: 0 on success, 1 on failure."""
    parser = argparse.ArgumentParser(
        prog="claimloom", description="Run a back-office job on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default whatever spark-submit has set"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in get_jobs().items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("config", help="a JSON file with the job's settings")
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = build_session(f"claimloom {args.job}", args.master)
        get_jobs()[args.job](Config.load(spark, args.config))
    except Exception:
        log.exception("%s failed", args.job)
        return 1
    return 0
