"""CLI for the training-data operators: ``python -m castledger.llm JOB --corpus ... --output ...``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from castledger.llm.queries import QUERIES
from castledger.operators.stages import stage_scope
from castledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="castledger.llm",
        description="Prepare a text corpus for training with Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, query in QUERIES.items():
        command = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        command.add_argument(
            "--corpus",
            metavar="FOLDER",
            required=True,
            help="holds documents.parquet and its companions",
        )
        command.add_argument(
            "--output",
            metavar="FOLDER",
            required=True,
            help="a new folder for the result, as Parquet",
        )
    args = parser.parse_args(argv)
    with stage_scope():
        QUERIES[args.job](
            build_session(f"castledger.llm {args.job}"), args.corpus
        ).write.parquet(args.output)


if __name__ == "__main__":
    main()
