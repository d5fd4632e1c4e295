"""Index a crawl, search it, or run one of the ready-made queries."""

import argparse
import inspect
import logging

from pyspark.sql import DataFrame, SparkSession

from pagesift.jobs.indexer import index_corpus, index_folder, refresh_lookup
from pagesift.jobs.searcher import (
    rank_from_archive,
    rank_from_index,
    search_archive,
    search_corpus,
)
from pagesift.operators.scoring import SCORERS
from pagesift.plans.catalog import all_queries
from pagesift.session import build_session
from pagesift.sources.journal import publish_table, resolve_published_path
from pagesift.sources.result_lines import write_result_lines


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    job = index_folder if args.file_per_page else index_corpus
    job(spark, args.corpus, args.weights, args.norms, args.quarantine)


def _run_refresh_lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    refresh_lookup(spark, args.corpus, args.weights, args.norms)


def _rank(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = (spark, args.weights, args.norms, _load_queries(spark, args))
    if args.archive_quarantine:
        hits = rank_from_archive(
            *inputs, args.archive_quarantine, SCORERS[args.scorer], args.limit
        )
    else:
        hits = rank_from_index(*inputs, SCORERS[args.scorer], args.limit)
    _publish_or_show(hits, args.output, "query_id", "rank")


def _search(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = (spark, args.corpus, args.weights, args.norms, _load_queries(spark, args))
    if args.archive_quarantine and args.require_unchanged:
        raise SystemExit(
            "Old index files have no fingerprint of their corpus, so --require-unchanged cannot be met"
        )
    if args.archive_quarantine:
        results = search_archive(*inputs, args.archive_quarantine)
    else:
        results = search_corpus(*inputs, require_unchanged=args.require_unchanged)
    if args.lines:
        write_result_lines(results, args.lines)
        print(resolve_published_path(spark, args.lines))
    else:
        _publish_or_show(results, args.output, "query_id", "rank")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = all_queries()[args.name]
    if args.work_dir and "work_dir" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} stores nothing, so it takes no --work-dir")
    _publish_or_show(
        query(
            spark,
            args.data_dir,
            **({"work_dir": args.work_dir} if args.work_dir else {}),
        ),
        args.output,
    )


def _load_queries(spark: SparkSession, args: argparse.Namespace) -> DataFrame | str:
    return spark.read.parquet(args.queries) if args.queries else args.query


def _publish_or_show(
    result: DataFrame, output_path: str | None, *sort_cols: str
) -> None:
    if output_path:
        publish_table(result, output_path)
        print(resolve_published_path(result.sparkSession, output_path))
    else:
        (result.orderBy(*sort_cols) if sort_cols else result).show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pagesift", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    output_help = "store the result here as Parquet, instead of showing its first rows"

    index = subparsers.add_parser(
        "index", help="write the weights and norms files of a corpus"
    )
    search = subparsers.add_parser(
        "search", help="rank, cluster and label hits, with snippets"
    )
    rank = subparsers.add_parser("rank", help="rank hits from the index files alone")
    refresh = subparsers.add_parser(
        "refresh",
        help="let searches skip files again after the corpus or index changed",
    )
    for command in (index, search, refresh):
        command.add_argument(
            "corpus", help="crawl files, a Parquet page table or a page store"
        )
    for command, job in (
        (index, _index),
        (search, _search),
        (rank, _rank),
        (refresh, _run_refresh_lookup),
    ):
        command.add_argument("weights", help="path of the weights file")
        command.add_argument("norms", help="path of the norms file")
        command.set_defaults(job=job)
    for command in (search, rank):
        query_group = command.add_mutually_exclusive_group(required=True)
        query_group.add_argument("--query", help="one query string")
        query_group.add_argument(
            "--queries", help="Parquet table of (query_id, query_text)"
        )
        command.add_argument(
            "--archive-quarantine",
            help="read old unquoted files, and put their damaged lines here",
        )

    index.add_argument("quarantine", help="where rejected records go")
    index.add_argument(
        "--file-per-page",
        action="store_true",
        help="the crawl is a tree with one file per page",
    )
    rank.add_argument(
        "--scorer",
        choices=SCORERS,
        default="cosine",
        help="how hits are scored (default: cosine)",
    )
    rank.add_argument("--limit", type=int, help="return only this many hits per query")
    rank.add_argument("--output", help=output_help)
    search.add_argument(
        "--require-unchanged",
        action="store_true",
        help="fail if the corpus has changed",
    )
    output_group = search.add_mutually_exclusive_group()
    output_group.add_argument("--output", help=output_help)
    output_group.add_argument(
        "--lines", help="store the result here as bar-separated lines"
    )

    run = subparsers.add_parser(
        "run", help="run a ready-made query on a folder of input tables"
    )
    run.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    run.add_argument("data_dir", help="folder that holds the input tables")
    run.add_argument(
        "--work-dir", help="where the query keeps its index, model or state"
    )
    run.add_argument("--output", help=output_help)
    run.set_defaults(job=_run_query)
    return parser


def main(argv: list[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("pagesift").setLevel(logging.INFO)
    args.job(build_session(), args)


if __name__ == "__main__":
    main()
