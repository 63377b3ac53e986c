"""Run one of the library's jobs on your own files and tables.

Inputs and outputs are URIs accessible to Spark. Config and purchase tables are read as Parquet,
or as JSON Lines if the URI ends in '.json'. Configure the cluster through ``spark-submit``.
"""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillcast import schemas
from tillcast.errors import ConfigurationError, TillcastError, UnknownTaskError
from tillcast.models.boosting import DEFAULT_TREES, TreeSettings
from tillcast.operators.cleaning import normalize_purchases
from tillcast.operators.enrichment import assign_country, with_home_country
from tillcast.operators.extract import sort_extract
from tillcast.operators.timeline import HORIZON_DAYS
from tillcast.plans import exports, relational, retraining
from tillcast.plans.feature_tables import rebuild_features
from tillcast.plans.forecast import write_forecast, train_models
from tillcast.plans.loading import Manifest, load_task
from tillcast.plans.normalizing import split_purchase_file
from tillcast.plans.refresh import Refresh
from tillcast.plans.scoring import ScoringOutputs, score_extract
from tillcast.queries.listing import discover_queries
from tillcast.session import build_session
from tillcast.sources import files
from tillcast.sources.catalog import Namespace, Table
from tillcast.sources.csv import validate_destination, read_fields, write_csv
from tillcast.sources.database import Database
from tillcast.sources.sql_file import run_database_file, run_sql_file
from tillcast.streaming.ingest import RawIngest, RedeliveryFilter
from tillcast.streaming.live_tables import LiveRevenue, LiveRfm
from tillcast.streaming.runtime import Inbox

FEED_JOBS = {
    "ingest": RawIngest,
    "drop-redeliveries": RedeliveryFilter,
    "rfm": LiveRfm,
    "revenue": LiveRevenue,
}


def _read_input(spark: SparkSession, uri: str) -> DataFrame:
    files.require_existing(spark, uri, "The table")
    return spark.read.json(uri) if uri.endswith(".json") else spark.read.parquet(uri)


def _namespace(spark: SparkSession, name: str) -> Namespace:
    namespace = Namespace(name)
    namespace.reopen(spark)
    return namespace


def _table(spark: SparkSession, qualified_name: str) -> Table:
    namespace, _, name = qualified_name.partition(".")
    if not namespace or not name:
        raise ConfigurationError(
            f"Name the table as namespace.table, not as {qualified_name!r}"
        )
    Namespace(namespace).create(spark)
    return Namespace(namespace).table(name)


def refresh(
    spark: SparkSession,
    source: str,
    folder: str,
    run: str = "",
    horizon_days: int = HORIZON_DAYS,
    settings: TreeSettings = DEFAULT_TREES,
) -> None:
    """Run a full refresh from the purchase file, or resume an incomplete run of the same file."""
    Refresh(spark, source, folder, horizon_days=horizon_days, settings=settings).run(
        run
    )


def load(
    spark: SparkSession,
    manifest: str,
    root: str,
    task: str,
    namespace: str,
    replace: bool = False,
) -> None:
    """Load the CSV files under root that a manifest lists for a task, one table per file."""
    entries = Manifest.from_table(root, _read_input(spark, manifest))
    load_task(spark, entries, task, _namespace(spark, namespace), replace)


def split(
    spark: SparkSession, source: str, sales: str, products: str, rejects: str
) -> None:
    """Split the purchase file into a sales file and a products file."""
    split_purchase_file(read_fields(spark, source), sales, products, rejects)


def extract(spark: SparkSession, output: str, namespace: str = "refined") -> None:
    """Join the namespace's sales and products, and write the result as sorted CSV."""
    exports.export_extract(spark, _namespace(spark, namespace), output)


def export(
    spark: SparkSession,
    targets: str,
    task: str,
    namespace: str = "refined",
    store: str = "s3a://",
) -> None:
    """Export the sorted extract to the task's bucket or report, as set in the targets table."""
    exporter = exports.Exporter(
        exports.read_export_targets(_read_input(spark, targets)), store
    )
    extract_df = exports.build_refined_extract(spark, _namespace(spark, namespace))
    exporter.export(task, sort_extract(extract_df))


def database(spark: SparkSession, output: str, namespace: str = "refined") -> None:
    """Copy the namespace's sales and products to the JDBC database; write its extract as CSV."""
    validate_destination(spark, output)
    target_db = Database.from_session(spark, namespace)
    refined = _namespace(spark, namespace)
    sales, products = (
        refined.table(name).read(spark) for name in ("sales", "products")
    )
    relational.load_refined_tables(
        target_db, sales, products, Namespace(f"{namespace}_quarantine")
    )
    write_csv(relational.query_extract(target_db), output)


def sql(
    spark: SparkSession, file: str, output: str, namespace: str = "refined"
) -> None:
    """Run a SQL file in a namespace, and write the last statement's result as CSV."""
    write_csv(run_sql_file(spark, file, _namespace(spark, namespace).name), output)


def fetch(
    spark: SparkSession, file: str, table: str, database: str = "refined"
) -> None:
    """Run a SQL file's query against the given JDBC database, and save the result to a table."""
    run_database_file(
        Database.from_session(spark, database), file, _table(spark, table)
    )


def score(
    spark: SparkSession,
    source: str,
    countries: str,
    folder: str,
    report: str = "reports.predictions",
    horizon_days: int = HORIZON_DAYS,
    settings: TreeSettings = DEFAULT_TREES,
) -> None:
    """Train on an extract and publish predictions, with country looked up or assigned by weight."""
    countries_df = _read_input(spark, countries)
    if "weight" in countries_df.columns:
        add_country = partial(assign_country, weights=countries_df)
    else:
        add_country = partial(with_home_country, countries=countries_df)
    outputs = ScoringOutputs.under(folder, _table(spark, report))
    score_extract(spark, source, outputs, add_country, horizon_days, settings)


def rebuild(spark: SparkSession, feed: str, day: str, table: str) -> None:
    """Overwrite a table with labelled features built from the feed as of an ISO date."""
    rebuild_features(
        _read_input(spark, feed), datetime.date.fromisoformat(day), _table(spark, table)
    )


def train(
    spark: SparkSession,
    lines: str,
    models: str,
    horizon_days: int = HORIZON_DAYS,
    settings: TreeSettings = DEFAULT_TREES,
) -> None:
    """Train the spend and purchase models on the purchase lines, and save them to a directory."""
    train_models(
        normalize_purchases(_read_input(spark, lines)), models, horizon_days, settings
    )


def retrain(
    spark: SparkSession,
    lines: str,
    cutoff: str,
    registry: str,
    horizon_days: int = HORIZON_DAYS,
    settings: TreeSettings = DEFAULT_TREES,
) -> None:
    """Train a spend model at an ISO cutoff date, and promote it if it beats the serving model."""
    purchases_df = normalize_purchases(_read_input(spark, lines))
    day = datetime.date.fromisoformat(cutoff)
    model_registry = retraining.ModelRegistry(spark, registry)
    print(retraining.retrain(purchases_df, day, model_registry, horizon_days, settings))


def forecast(
    spark: SparkSession, lines: str, countries: str, models: str, table: str
) -> None:
    """Overwrite a table with the saved models' forecast for every customer."""
    purchases_df = normalize_purchases(_read_input(spark, lines))
    write_forecast(
        purchases_df, _read_input(spark, countries), models, _table(spark, table)
    )


def follow(
    spark: SparkSession, job: str, inbox: str, folder: str, every: str = ""
) -> None:
    """Run a streaming job (ingest, drop-redeliveries, rfm or revenue) once or on an interval."""
    if job not in FEED_JOBS:
        raise UnknownTaskError(
            f"There is no feed job {job!r}; the jobs are {list(FEED_JOBS)}"
        )
    FEED_JOBS[job](Inbox(spark, inbox, schemas.PURCHASE_FEED), folder).run(every)


def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> None:
    """Run a query on a directory of tables; show the first rows or write the full result as CSV."""
    queries = discover_queries()
    if name not in queries:
        raise UnknownTaskError(
            f"There is no query {name!r}; the queries are {sorted(queries)}"
        )
    result_df = queries[name](spark, data_dir)
    if output:
        write_csv(result_df, output)
    else:
        result_df.show()


COMMANDS = (
    refresh,
    load,
    split,
    extract,
    export,
    database,
    sql,
    fetch,
    score,
    rebuild,
    train,
    retrain,
    forecast,
    follow,
    query,
)


def _add_arguments(
    parser: argparse.ArgumentParser, command: Callable[..., object]
) -> None:
    """Add an argument for each parameter except ``spark``; those with defaults become options."""
    for name, parameter in inspect.signature(command).parameters.items():
        option = "--" + name.replace("_", "-")
        default = parameter.default
        if name == "spark":
            continue
        if default is parameter.empty:
            parser.add_argument(name)
        elif default is False:
            parser.add_argument(option, action="store_true")
        elif default is DEFAULT_TREES:
            _add_arguments(parser, TreeSettings)
        else:
            help_text = f"default: {default}" if default else None
            parser.add_argument(
                option, type=type(default), default=default, help=help_text
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the command. Exit without a traceback on ``TillcastError``."""
    parser = argparse.ArgumentParser(prog="tillcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        _add_arguments(subparser, command)
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    if "settings" in inspect.signature(command).parameters:
        arguments["settings"] = TreeSettings(
            *(arguments.pop(f.name) for f in fields(TreeSettings))
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    try:
        command(build_session(f"tillcast {command.__name__}"), **arguments)
    except TillcastError as error:
        parser.exit(1, f"tillcast: {error}\n")
