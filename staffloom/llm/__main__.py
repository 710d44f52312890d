"""``python -m staffloom.llm QUERY CORPUS``: run one corpus operator over a folder of tables."""

import argparse
from collections.abc import Sequence

from staffloom.llm import queries
from staffloom.session import build_session

QUERIES = (
    queries.language_id,
    queries.quality_rules,
    queries.quality_classifier,
    queries.language_model_scores,
    queries.line_dedup,
    queries.simhash_near_dedup,
    queries.substring_dedup,
    queries.approximate_neighbours,
    queries.byte_bpe_round_trip,
    queries.mixture_packing,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, and show its first rows or write the full result to ``--output``."""
    parser = argparse.ArgumentParser(prog="staffloom.llm")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "corpus", help="folder with one <table>.parquet per table"
        )
        subparser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    result_df = args.query(build_session(), args.corpus)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
