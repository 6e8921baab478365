"""Run a query, or a job on a persistent store, from the command line."""

from argparse import ArgumentParser, Namespace
from datetime import date
from inspect import getdoc

from pyspark.sql import DataFrame

from chartwright.jobs import loading, updates
from chartwright.plans import all_queries
from chartwright.session import build_session
from chartwright.sources.database_store import DatabaseStore
from chartwright.sources.history_files import write_store_history
from chartwright.sources.layout import PartitionLayout
from chartwright.sources.quarantine import Quarantine
from chartwright.sources.relational import Database
from chartwright.sources.store import ChartStore
from chartwright.sources.tables import Tables, stream_raw_pages
from chartwright.streaming.output import StreamOutput
from chartwright.streaming.writers import ingest_pages

_STORE_JOBS = {
    "adopt": "start the store from the folder's charts and entries, without copying them",
    "load": "run the folder's load requests on its landed pages",
    "backfill": "load every landed week that the store lacks",
    "ingest": "stream in the pages that have landed since the last run",
    "load-files": "load a folder tree of saved HTML pages",
    "append": "add the weeks of the snapshot feed that the store lacks",
    "overwrite": "replace weeks by their latest version in the snapshot feed",
    "import-history": "add the weeks that only the flat history has",
    "delete": "remove the weeks listed in week_removals, and entries without a week",
}
_STORE_ONLY_JOBS = {
    "compact": "rewrite the store without its replaced and deleted rows",
    "export-history": "write the store as flat history, which the song and artist queries read",
    "export-database": "publish the store to a relational database",
    "sync-database": "make an earlier database export equal to the store again",
}


def main(argv: list[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30}{getdoc(query).splitlines()[0]}")
        return
    tables = Tables(build_session(args.local_cores), getattr(args, "data", ""))
    if args.command == "load-database":
        store = DatabaseStore(Database(tables.spark, args.url), args.weeks_per_commit)
        _run_load_requests(args, tables, store, Quarantine(args.quarantine))
        return
    if args.command != "query":
        store = _run_store_job(args, tables)
        print(
            f"The store is at version {store.version} and holds {store.charts().count()} weeks."
        )
        return
    result = all_queries()[args.name](tables.spark, tables.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=40)


def _run_store_job(args: Namespace, tables: Tables) -> ChartStore:
    spark, path = tables.spark, args.store
    layout = PartitionLayout(*args.layout) if args.layout else None
    store = ChartStore(spark, path, layout)
    quarantine = Quarantine(f"{path}/quarantine")
    match args.command:
        case "adopt":
            return ChartStore.copy_of(
                spark, path, tables.path("charts"), tables.path("entries")
            )
        case "load":
            _run_load_requests(args, tables, store, quarantine)
        case "backfill":
            inputs = tables.raw_pages(), tables.catalog(), store, quarantine
            loading.load_landed_weeks(*inputs, args.weeks_per_commit, args.legacy)
        case "ingest":
            responses = stream_raw_pages(
                spark, tables.path("raw_pages"), args.files_per_batch
            )
            output = StreamOutput(f"{path}/page-stream", args.keep_running)
            ingest_pages(
                responses, tables.catalog(), store, quarantine, output, args.legacy
            )
        case "load-files":
            inputs = args.pages, tables.catalog(), store, quarantine
            _show_outcome_counts(loading.load_page_tree(*inputs, args.legacy))
        case "append":
            _show_outcome_counts(
                updates.append_feed(tables.snapshot_feed(), store, args.strict)
            )
        case "overwrite":
            updates.overwrite_from_feed(tables.snapshot_feed(), store, quarantine)
        case "import-history":
            updates.import_history(
                tables.history(), tables.catalog(), store, quarantine
            )
        case "delete":
            updates.delete_weeks(tables.week_removals(), store)
        case "compact":
            for folder in updates.compact_store(store, quarantine, layout):
                print(f"No longer needed: {folder}")
        case "export-history":
            write_store_history(store.history(), args.out)
        case "export-database":
            database = Database(spark, args.url)
            updates.export_store(store.charts(), store.entries(), database, quarantine)
        case "sync-database":
            updates.sync_database(
                store, Database(spark, args.url), args.weeks_per_commit
            )
    return store


def _run_load_requests(
    args: Namespace,
    tables: Tables,
    store: ChartStore | DatabaseStore,
    quarantine: Quarantine,
) -> None:
    inputs = tables.requests(), tables.raw_pages(), tables.catalog(), store, quarantine
    _show_outcome_counts(
        loading.run_requests(*inputs, args.today, args.legacy).report()
    )


def _show_outcome_counts(report: DataFrame) -> None:
    report.groupBy("outcome").count().orderBy("outcome").show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="chartwright", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, on so many cores"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries")
    query = commands.add_parser("query", help="run one query")
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument(
        "--out", help="new folder for the result; without it, a preview is printed"
    )
    job_help = _STORE_JOBS | _STORE_ONLY_JOBS
    jobs = {
        name: commands.add_parser(name, help=help_text)
        for name, help_text in job_help.items()
    }
    for job in jobs.values():
        job.add_argument(
            "--store", required=True, help="folder of the store; created if absent"
        )
        job.add_argument(
            "--layout",
            nargs=2,
            type=int,
            metavar=("YEARS", "BUCKETS"),
            help="how to partition the store, at its first write or when compacting",
        )
    load_database = jobs["load-database"] = commands.add_parser(
        "load-database",
        help="run the folder's load requests against a relational database",
    )
    load_database.add_argument(
        "--quarantine", required=True, help="folder for the rows set aside"
    )
    for command in [query, load_database, *(jobs[name] for name in _STORE_JOBS)]:
        command.add_argument("--data", required=True, help="folder of the input tables")
    for name in ["load", "load-database", "load-files", "backfill", "ingest"]:
        jobs[name].add_argument(
            "--careful-text",
            dest="legacy",
            action="store_false",
            help="skip the legacy text rules",
        )
    jobs["export-history"].add_argument(
        "--out", required=True, help="new folder for the files"
    )
    for name in ["export-database", "sync-database", "load-database"]:
        jobs[name].add_argument("--url", required=True, help="JDBC address")
    for name in ["sync-database", "load-database"]:
        jobs[name].add_argument("--weeks-per-commit", type=int, default=100)
    for name in ["load", "load-database"]:
        jobs[name].add_argument(
            "--today", type=date.fromisoformat, default=date.today()
        )
    jobs["load-files"].add_argument("--pages", required=True, help="root of the tree")
    jobs["backfill"].add_argument("--weeks-per-commit", type=int)
    jobs["ingest"].add_argument("--files-per-batch", type=int, default=1000)
    jobs["ingest"].add_argument(
        "--keep-running", action="store_true", help="wait for more files"
    )
    jobs["append"].add_argument(
        "--strict", action="store_true", help="fail on a stored week"
    )
    return parser
