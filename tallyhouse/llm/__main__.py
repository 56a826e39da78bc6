"""CLI entry point: ``python -m tallyhouse.llm <query> --input <folder> --output <new folder>``."""

import argparse
from collections.abc import Sequence

from tallyhouse.llm import queries
from tallyhouse.session import build_session, configure_shuffle_partitions
from tallyhouse.sources.folders import Folder

QUERIES = {
    query.__name__: query
    for query in (
        queries.archived_pages,
        queries.page_main_texts,
        queries.without_site_boilerplate,
        queries.predicted_languages,
        queries.exact_duplicate_groups,
        queries.near_duplicate_groups,
        queries.benchmark_contamination,
        queries.quality_resemblance,
        queries.packed_sequences,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tallyhouse.llm",
        description="Apply a corpus operator to the tables of a folder.",
        epilog="\n".join(
            f"{name:26} {query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=QUERIES, metavar="query")
    parser.add_argument(
        "--input", required=True, help="folder of tables named <table>.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    configure_shuffle_partitions(spark, Folder(spark, args.input).size_bytes())
    QUERIES[args.query](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
