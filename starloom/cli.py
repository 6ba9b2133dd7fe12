"""The command line: ``python -m starloom COMMAND``, or ``spark-submit starloom/__main__.py COMMAND``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs import (
    appends,
    corrections,
    customer_dimension,
    database,
    exports,
    keys,
    star_load,
)
from starloom.jobs.fact_maintenance import MonthlyFact
from starloom.plans.definition import StarDefinition
from starloom.plans.facts import RentalCounter
from starloom.plans.rental_definition import RENTAL_DEFINITION
from starloom.plans.star import RENTAL_STAR
from starloom.plans.versions import with_current_versions
from starloom.queries import QUERIES
from starloom.session import build_session
from starloom.sources import catalog, delimited
from starloom.sources.jdbc import Database
from starloom.sources.store import TableStore
from starloom.sources.tables import ALL_TABLES, SHOP_TABLES, parquet_tables
from starloom.sources.warehouse import Warehouse
from starloom.streaming import activity, landing, star
from starloom.streaming.feed import Feed

MAX_DISPLAY_ROWS = 50
# Unless told otherwise, a merge assumes that a row is in the source this long after its ``last_update``.
LATE_ARRIVAL_DELAY = timedelta(days=1)

_SHOP_TABLES = {spec.name: spec for spec in SHOP_TABLES}


def load(spark: SparkSession, args: Namespace) -> None:
    """Load the star, or resume a load that was stopped."""
    definition = (
        StarDefinition.load(spark, args.definition) if args.definition else None
    )
    layout = definition.to_star(spark) if definition else RENTAL_STAR
    tables = parquet_tables(
        spark, args.source, definition.source_specs if definition else ALL_TABLES
    )
    if args.current:
        tables = with_current_versions(tables)
    warehouse = Warehouse(spark, args.warehouse, args.schema)
    if args.dimension:
        star_load.load_dimension(tables, warehouse, args.dimension, layout)
    elif args.strict:
        star_load.load_star_strictly(tables, warehouse, layout)
    else:
        star_load.load_star(
            tables,
            warehouse,
            layout,
            label=star_load.CURRENT_VERSIONS if args.current else "",
        )
    _show(star_load.load_report(warehouse, layout))


def save(spark: SparkSession, args: Namespace) -> None:
    """Save the rental star's definition to a new file, to be edited or loaded later."""
    RENTAL_DEFINITION.save(spark, args.file)


def load_database(spark: SparkSession, args: Namespace) -> None:
    """Load the star, or one dimension, from one schema of a database into another."""
    shop = Database.from_profile(args.profile, args.section)
    work = Warehouse(spark, args.warehouse)
    definition = (
        StarDefinition.load(spark, args.definition) if args.definition else None
    )
    database.load_star_in_database(
        shop,
        args.source_schema,
        args.star_schema,
        work,
        dict(args.rename),
        definition,
        args.dimension,
    )
    _show(
        star_load.load_report(
            work, definition.to_star(spark) if definition else RENTAL_STAR
        )
    )


def extract(spark: SparkSession, args: Namespace) -> None:
    """Copy any database table, or chosen columns of it, to a new Parquet folder."""
    shop = Database.from_profile(args.profile, args.section)
    spec = shop.describe(spark, args.source_schema, args.table, args.columns).without(
        *args.without
    )
    database.extract_table(
        spark, shop, args.source_schema, spec, args.output, args.slice_by, args.cuts
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Append comma-separated files to a stored table, quarantining lines that do not parse."""
    spec = _SHOP_TABLES[args.table].without(*args.without)
    appends.ingest_delimited(TableStore(spark, args.warehouse), spec, args.delivery)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the source's rows into a stored table."""
    tables = parquet_tables(spark, args.source)
    store = TableStore(spark, args.warehouse)
    with store.transaction() as transaction:
        match args.what:
            case "rentals":
                fact = MonthlyFact(transaction, tables)
                fact.restate()
                fact.add_new_rentals(_resolve_cutoff(spark, args))
            case "corrections":
                corrections.apply_corrections(
                    transaction, RentalCounter.of(tables), tables["rentals"]
                )
            case "customers":
                customer_dimension.upsert_customers(transaction, tables["renters"])
            case "history":
                customer_dimension.merge_customer_history(
                    transaction, tables["renters"]
                )
            case "placeholders":
                customer_dimension.infer_customers(
                    transaction, tables["renters"], tables["rentals"]
                )
            case "keys":
                keys.assign_surrogate_keys(
                    transaction, keys.CUSTOMER_KEYS, tables["renters"]
                )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild chosen months of the monthly fact."""
    tables = parquet_tables(spark, args.source)
    with TableStore(spark, args.warehouse).transaction() as transaction:
        MonthlyFact(transaction, tables).backfill(
            args.months, _resolve_cutoff(spark, args)
        )


def follow(spark: SparkSession, args: Namespace) -> None:
    """Keep a stored table current from a folder of arriving Parquet files."""
    feed = Feed(args.feed, args.every, args.max_files)
    store = TableStore(spark, args.warehouse)
    tables = parquet_tables(spark, args.source)
    streams = {
        "fact": lambda: star.follow_fact(
            feed, store, RentalCounter.of(tables).materialized()
        ),
        "dates": lambda: star.follow_dates(feed, store),
        "customers": lambda: star.follow_customers(feed, store),
        "landing": lambda: landing.follow_without_repeats(feed, store),
        "validation": lambda: landing.follow_with_validation(feed, store, tables),
        "store-hours": lambda: activity.follow_store_hours(feed, store, tables),
        "visits": lambda: activity.follow_visits(feed, store),
    }
    streams[args.what]().awaitTermination()


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the loaded star as one flat table of text files."""
    wide = exports.flatten_star(TableStore(spark, args.warehouse))
    delimited.write_table(wide, args.output, exports.WIDE_STAR)


def schemas(spark: SparkSession, args: Namespace) -> None:
    """List the schemas of the catalog, or of a database."""
    if not args.profile:
        print(*catalog.list_schemas(spark), sep="\n")
        return
    with Database.from_profile(args.profile, args.section).connect(spark) as connection:
        print(*connection.list_schemas(), sep="\n")


def drop(spark: SparkSession, args: Namespace) -> None:
    """Drop a warehouse schema with its tables, in the catalog or in a database. Never the source schema."""
    if args.profile:
        with Database.from_profile(args.profile, args.section).connect(
            spark
        ) as connection:
            outcome = connection.drop_schema(
                args.schema, protected=[args.source_schema]
            )
    else:
        outcome = Warehouse(spark, args.warehouse, args.schema).drop(
            protected=[args.source_schema]
        )
    if outcome is catalog.DropOutcome.REFUSED:
        raise SystemExit(f"{args.schema} is protected and was not dropped")
    print(outcome)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, and show its first rows or write them all to a new Parquet folder."""
    _show_or_write(QUERIES[args.name](spark, args.source), args.output)


def read(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows of a stored table, or copy them all to a new Parquet folder."""
    store = TableStore(spark, args.warehouse)
    _show_or_write(store.read(store.spec_of(args.name)), args.output)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the many small folders that appends and streams leave in a stored table."""
    store = TableStore(spark, args.warehouse)
    store.compact(store.spec_of(args.name))


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders of a warehouse that no current table uses, for a retention job to remove."""
    print(*TableStore(spark, args.warehouse).superseded_folders(), sep="\n")


def _show_or_write(rows: DataFrame, folder: str | None) -> None:
    if folder:
        rows.write.parquet(folder)
    else:
        _show(rows)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _resolve_cutoff(spark: SparkSession, args: Namespace) -> datetime:
    return (
        args.until
        or spark.sql("SELECT localtimestamp()").first()[0] - LATE_ARRIVAL_DELAY
    )


def _month(text: str) -> tuple[int, int]:
    first_day = datetime.strptime(text, "%Y-%m")
    return first_day.year, first_day.month


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="starloom",
        description="Build, check and maintain a star-schema warehouse.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    shared = {
        "source": {
            "required": True,
            "help": "folder of the source tables, each NAME.parquet",
        },
        "warehouse": {"required": True, "help": "folder of the stored tables"},
        "output": {"required": True, "help": "folder to create"},
        "profile": {"required": True, "help": "INI file that describes the database"},
        "section": {
            "default": "postgresql",
            "help": "section of the profile (default: %(default)s)",
        },
        "source-schema": {
            "default": "public",
            "help": "schema of the source tables (default: %(default)s)",
        },
        "table": {"required": True, "choices": _SHOP_TABLES},
        "without": {
            "nargs": "+",
            "default": [],
            "metavar": "COLUMN",
            "help": "columns to leave out",
        },
        "definition": {
            "help": "saved star definition to load instead of the rental star"
        },
        "dimension": {"help": "load only this dimension"},
        "until": {
            "type": datetime.fromisoformat,
            "help": "shop time before which the source's rentals are complete (default: a day ago)",
        },
    }

    def command(
        run: Callable[[SparkSession, Namespace], None], *options: str
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for option in options:
            subparser.add_argument(f"--{option}", **shared[option])
        return subparser

    loading = command(load, "source", "warehouse")
    loading.add_argument(
        "--schema", help="catalog schema in which to publish the tables"
    )
    content = loading.add_mutually_exclusive_group()
    content.add_argument("--definition", **shared["definition"])
    content.add_argument(
        "--current",
        action="store_true",
        help="use only the latest version of each source row",
    )
    mode = loading.add_mutually_exclusive_group()
    mode.add_argument(
        "--strict", action="store_true", help="refuse the whole load if any row is bad"
    )
    mode.add_argument("--dimension", **shared["dimension"])
    command(save).add_argument("file", help="JSON file to create")

    copying = command(
        load_database,
        "profile",
        "section",
        "source-schema",
        "warehouse",
        "definition",
        "dimension",
    )
    copying.add_argument(
        "--star-schema", required=True, help="database schema that receives the star"
    )
    copying.add_argument(
        "--rename",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "IN_DATABASE"),
    )

    extracting = command(
        extract, "profile", "section", "source-schema", "without", "output"
    )
    extracting.add_argument(
        "--table", required=True, help="name of the table in the database"
    )
    extracting.add_argument(
        "--columns",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="columns to copy (default: all)",
    )
    extracting.add_argument(
        "--slice-by",
        metavar="COLUMN",
        help="integer column to slice by (default: the first)",
    )
    extracting.add_argument(
        "--cuts",
        nargs="+",
        type=int,
        default=[],
        help="values at which its slices begin",
    )

    command(ingest, "warehouse", "table", "without").add_argument(
        "delivery", help="file or folder to read"
    )
    command(merge, "source", "warehouse", "until").add_argument(
        "what",
        choices=[
            "rentals",
            "corrections",
            "customers",
            "history",
            "placeholders",
            "keys",
        ],
    )
    command(backfill, "source", "warehouse", "until").add_argument(
        "months", nargs="+", type=_month, metavar="YYYY-MM"
    )

    following = command(follow, "source", "warehouse")
    following.add_argument(
        "what",
        choices=[
            "fact",
            "dates",
            "customers",
            "landing",
            "validation",
            "store-hours",
            "visits",
        ],
    )
    following.add_argument(
        "--feed", required=True, help="folder in which the files arrive"
    )
    following.add_argument(
        "--every", help='keep running at an interval such as "5 minutes"'
    )
    following.add_argument("--max-files", type=int, help="most files in one increment")

    command(export, "warehouse", "output")
    command(schemas, "section").add_argument(
        "--profile", help=shared["profile"]["help"]
    )

    dropping = command(drop, "section", "source-schema")
    dropping.add_argument("schema")
    place = dropping.add_mutually_exclusive_group(required=True)
    for option in ("warehouse", "profile"):
        place.add_argument(f"--{option}", help=shared[option]["help"])

    querying = command(query, "source")
    querying.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    querying.add_argument("--output", help=shared["output"]["help"])

    reading = command(read, "warehouse")
    reading.add_argument("name", help="name of the table")
    reading.add_argument("--output", help=shared["output"]["help"])

    command(compact, "warehouse").add_argument("name", help="name of the table")
    command(superseded, "warehouse")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except star_load.LoadRefused as refusal:
        for table in refusal.bad_rows:
            _show(refusal.violations(table))
        raise SystemExit(str(refusal)) from refusal
