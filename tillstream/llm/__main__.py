"""Runs one corpus job on a data folder and writes its result to a new Parquet folder."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tillstream.llm import jobs
from tillstream.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="tillstream.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__:
            subparser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
            subparser.add_argument("data_dir")
            subparser.add_argument("out")
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.out)


if __name__ == "__main__":
    main()
