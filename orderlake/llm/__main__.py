"""``python -m orderlake.llm JOB TABLES OUTPUT`` runs one corpus job and writes its result as Parquet."""

import argparse
from collections.abc import Sequence

from orderlake.llm import queries
from orderlake.session import start_session

JOBS = (
    queries.toxicity_scores,
    queries.pseudo_likelihoods,
    queries.document_licences,
    queries.benchmark_contamination,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.tempered_mixture,
    queries.chat_windows,
    queries.tokenized_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m orderlake.llm", description="Run one corpus job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "tables", help="the folder with documents.parquet and the other tables"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(start_session(args.job.__name__), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
