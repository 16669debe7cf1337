"""Run a whole review from the command line.

    python -m revisa TERM_FOLDER OUTPUT_FOLDER [--timestamp YYYYmmdd_HHMM]

TERM_FOLDER holds the stored tables of one term; every output (prepared tables,
figures, dossiers, decisions and both report folders) goes under OUTPUT_FOLDER.
The headline figures are printed at the end.
"""

from __future__ import annotations

import argparse

from revisa.plans.review import report_timestamp, run_review_session
from revisa.session import build_session
from revisa.sources.tables import ReviewTables


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the session and print the headline figures."""
    parser = argparse.ArgumentParser(prog="revisa", description="Run a review session over one term's tables.")
    parser.add_argument("term_folder")
    parser.add_argument("output_folder")
    parser.add_argument("--timestamp", default=None, help="report timestamp, formatted YYYYmmdd_HHMM")
    args = parser.parse_args(argv)
    spark = build_session()
    figures = run_review_session(
        spark, ReviewTables(spark, args.term_folder), args.output_folder, args.timestamp or report_timestamp()
    )
    figures.show(truncate=False)


if __name__ == "__main__":
    main()
