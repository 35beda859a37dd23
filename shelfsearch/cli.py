"""The command line: build an index, add to it and search it. The modes share nothing but the store."""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsearch.operators.indexing import index_from_postings
from shelfsearch.operators.requests import NORMALIZED, VERBATIM
from shelfsearch.operators.scoring import PAGE_SIZE
from shelfsearch.session import get_session
from shelfsearch.sources.files import SharedPath
from shelfsearch.sources.folders import scan_books
from shelfsearch.sources.index_text import export_index, import_index
from shelfsearch.sources.result_json import RESULTS, read_answer_page
from shelfsearch.sources.tables import SCHEMAS, stream_table
from shelfsearch.store.commits import ConcurrentChangeError
from shelfsearch.store.index_store import IndexStore, MissingIndexError
from shelfsearch.store.serving import publish_answers, publish_batch, publish_search
from shelfsearch.store.uploads import add_uploads
from shelfsearch.streaming.uploads import index_files, index_uploads


def _build(spark: SparkSession, store: IndexStore, args: argparse.Namespace) -> None:
    if args.files:
        store.build_from_folder(args.files)
    else:
        store.build(spark.read.schema(SCHEMAS["books"]).parquet(args.table))


def _import(spark: SparkSession, store: IndexStore, args: argparse.Namespace) -> None:
    store.save(index_from_postings(import_index(spark, args.files, args.quarantine)))


def _export(_spark: SparkSession, store: IndexStore, args: argparse.Namespace) -> None:
    export_index(store.open(), args.output, args.refused, whole=not args.split_lists)


def _add_files(spark: SparkSession, store: IndexStore, path: str) -> DataFrame:
    """Index the files at ``path`` and return the status of each: ``added``, ``duplicate`` or ``hidden``."""
    docs = scan_books(spark, path)
    added_docs = store.add(docs).docs.select("doc", F.lit("added").alias("status"))
    hidden_name = F.explode(
        F.lit(SharedPath(spark, path).hidden_names()).cast("array<string>")
    )
    report = (
        docs.select("doc")
        .join(added_docs, "doc", "left")
        .fillna("duplicate", ["status"])
    )
    return report.union(
        spark.range(1, numPartitions=1).select(hidden_name, F.lit("hidden"))
    )


def _add(spark: SparkSession, store: IndexStore, args: argparse.Namespace) -> None:
    store.current()
    if args.files:
        report = _add_files(spark, store, args.files)
    else:
        report = add_uploads(
            store,
            spark.read.schema(SCHEMAS["uploads"]).parquet(args.uploads),
            args.exportable_names,
        )
    if args.report:
        report.write.parquet(args.report, mode="overwrite")
    else:
        for status, count in (
            report.groupBy("status").count().orderBy("status").collect()
        ):
            print(f"{status}: {count}")


def _search(spark: SparkSession, store: IndexStore, args: argparse.Namespace) -> None:
    options = {
        "normalize": not args.verbatim,
        "offset": args.offset,
        "size": args.page_size,
    }
    if args.queries:
        publish_batch(
            store,
            spark.read.schema(SCHEMAS["saved_queries"]).parquet(args.queries),
            args.output,
            **options,
        )
    else:
        publish_search(
            store, args.query, args.output, scores_path=args.scores, **options
        )


def _publish(spark: SparkSession, store: IndexStore, args: argparse.Namespace) -> None:
    publish_answers(
        store,
        spark.read.schema(SCHEMAS["saved_queries"]).parquet(args.queries),
        args.output,
    )


def _page(spark: SparkSession, _store: None, args: argparse.Namespace) -> None:
    match_mode = VERBATIM if args.verbatim else NORMALIZED
    page = read_answer_page(
        spark, args.answers, args.query_id, match_mode, args.offset, args.page_size
    )
    print(
        json.dumps(
            {
                RESULTS: [
                    hit.asDict() for hit in page.orderBy("rank").drop("rank").collect()
                ]
            }
        )
    )


def _watch(spark: SparkSession, store: IndexStore, args: argparse.Namespace) -> None:
    if args.files:
        stream = index_files(args.files, store, args.checkpoint, args.interval)
    else:
        stream = index_uploads(
            stream_table(spark, args.uploads, "uploads"),
            store,
            args.checkpoint,
            args.interval,
        )
    stream.awaitTermination()


def _remove(spark: SparkSession, store: IndexStore, args: argparse.Namespace) -> None:
    store.remove(spark.read.schema(SCHEMAS["removals"]).parquet(args.names))
    _purge_or_warn(store, args.purge)


def _replace(spark: SparkSession, store: IndexStore, args: argparse.Namespace) -> None:
    store.replace(scan_books(spark, args.files))
    _purge_or_warn(store, args.purge)


def _compact(
    _spark: SparkSession, store: IndexStore, _args: argparse.Namespace
) -> None:
    store.compact()
    _print_retired_folders(store.folder.retired())


def _purge_or_warn(store: IndexStore, purge: bool) -> None:
    if purge:
        _print_retired_folders(store.purge())
    else:
        print(
            "Old texts are hidden from searches, but stay in the store's files until --purge or compact."
        )


def _print_retired_folders(folders: Sequence[str]) -> None:
    for path in folders:
        print(f"retired: {path}")


def _parse_count_arg(value: str) -> int:
    if not value.isdecimal():
        raise argparse.ArgumentTypeError(f"{value} is not a whole number from 0")
    return int(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfsearch", description=__doc__)
    subparsers = parser.add_subparsers(dest="mode", required=True)

    def add_command(
        name: str, job: Callable[..., None], summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--store", required=True, help="folder of the stored index"
        )
        subparser.set_defaults(job=job)
        return subparser

    def add_pagination_args(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--verbatim",
            action="store_true",
            help="words exactly as typed, scores zero-padded",
        )
        subparser.add_argument(
            "--offset",
            type=_parse_count_arg,
            default=0,
            help="how many of the best hits to skip",
        )
        subparser.add_argument(
            "--page-size",
            type=_parse_count_arg,
            default=PAGE_SIZE,
            help="how many hits to give",
        )

    build = add_command(
        "build", _build, "Index a corpus in place of any earlier index."
    )
    source = build.add_mutually_exclusive_group(required=True)
    source.add_argument("--files", help="folder of UTF-8 text files")
    source.add_argument("--table", help="Parquet table with the columns doc and text")

    add = add_command("add", _add, "Add documents whose names are not taken.")
    source = add.add_mutually_exclusive_group(required=True)
    source.add_argument("--files", help="one text file, or a folder of them")
    source.add_argument("--uploads", help="Parquet table of uploads")
    add.add_argument(
        "--report",
        help="table to write each document's status to, instead of printing totals",
    )
    add.add_argument(
        "--exportable-names",
        action="store_true",
        help="with --uploads, refuse names with white space",
    )

    load = add_command(
        "import", _import, "Load a text index in place of any earlier index."
    )
    load.add_argument(
        "--files", required=True, help="one text index file, or a folder of them"
    )
    load.add_argument("--quarantine", required=True, help="table for the damaged lines")

    export = add_command("export", _export, "Write the whole index as text.")
    export.add_argument("--output", required=True, help="folder for the text files")
    export.add_argument(
        "--refused",
        required=True,
        help="table for the names that the text layout cannot hold",
    )
    export.add_argument(
        "--split-lists",
        action="store_true",
        help="let a very common term take several lines",
    )

    search = add_command("search", _search, "Answer one query or a table of them.")
    source = search.add_mutually_exclusive_group(required=True)
    source.add_argument("--query", help="the words to search for")
    source.add_argument(
        "--queries", help="Parquet table with the columns query_id and query_text"
    )
    search.add_argument(
        "--output",
        required=True,
        help="JSON file for --query, Parquet table for --queries",
    )
    search.add_argument(
        "--scores", help="with --query, a folder for all hits as text lines"
    )
    add_pagination_args(search)

    publish = add_command(
        "publish",
        _publish,
        "Write a JSON file with every hit for each query in both match modes.",
    )
    publish.add_argument(
        "--queries",
        required=True,
        help="Parquet table with the columns query_id and query_text",
    )
    publish.add_argument("--output", required=True, help="folder for the answers")

    page = subparsers.add_parser(
        "page", help="Print one page of a published answer, without searching again."
    )
    page.add_argument("--answers", required=True, help="the folder that publish wrote")
    page.add_argument(
        "--query-id", type=int, required=True, help="the query whose answer to read"
    )
    page.set_defaults(job=_page, store=None)
    add_pagination_args(page)

    watch = add_command(
        "watch", _watch, "Add documents as they arrive in a drop folder."
    )
    source = watch.add_mutually_exclusive_group(required=True)
    source.add_argument("--files", help="drop folder for text files")
    source.add_argument("--uploads", help="drop folder for Parquet files of uploads")
    watch.add_argument(
        "--checkpoint",
        required=True,
        help="folder in which the stream notes its progress",
    )
    watch.add_argument(
        "--interval", help="keep running and look this often, as in '1 minute'"
    )

    replace = add_command(
        "replace", _replace, "Put in new editions of documents, or new documents."
    )
    replace.add_argument(
        "--files", required=True, help="one text file, or a folder of them"
    )

    remove = add_command("remove", _remove, "Take documents out of the store.")
    remove.add_argument(
        "--names", required=True, help="Parquet table with the column doc"
    )
    for subparser in (replace, remove):
        subparser.add_argument(
            "--purge",
            action="store_true",
            help="rewrite the batches that hold the old texts",
        )

    add_command(
        "compact",
        _compact,
        "Rewrite the store as one batch and list the folders that it no longer uses.",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand. Raise ``SystemExit`` with a message on invalid arguments, missing input or a missing index."""
    args = _build_parser().parse_args(argv)
    spark = spark or get_session()
    try:
        args.job(spark, args.store and IndexStore(spark, args.store), args)
    except (MissingIndexError, ConcurrentChangeError, AnalysisException) as error:
        raise SystemExit(f"shelfsearch {args.mode}: {error}") from error
