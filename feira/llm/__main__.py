"""Command-line interface: ``python -m feira.llm REPORT --data DIR --output DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from feira.llm import queries
from feira.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report on a corpus directory and write the result as Parquet."""
    parser = argparse.ArgumentParser("feira.llm", description=queries.__doc__)
    parser.add_argument("report", choices=queries.__all__)
    parser.add_argument("--data", required=True, help="the corpus folder")
    parser.add_argument(
        "--output", required=True, help="new folder to write the report to"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    report_df = getattr(queries, args.report)(build_session(args.master), args.data)
    report_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
