"""Command-line interface with one command per job, for use from a scheduler or a shell.

Every command is safe to rerun after a failure and resumes from the current warehouse state.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.plans.athletes import jobs as athletes
from quayside.plans.cards import jobs as cards
from quayside.plans.devices import jobs as devices
from quayside.plans.games import jobs as games
from quayside.plans.incidents import jobs as incidents
from quayside.plans.members import jobs as members
from quayside.plans.registry import find_queries
from quayside.plans.sensors import jobs as sensors
from quayside.plans.servers import jobs as servers
from quayside.plans.stores import jobs as stores
from quayside.plans.tolls import jobs as tolls
from quayside.session import build_session
from quayside.sinks.landing import OnError
from quayside.sinks.warehouse import Warehouse
from quayside.sources import crawler
from quayside.sources.catalog import Catalog
from quayside.sources.database import Database
from quayside.sources.stage import FolderStage
from quayside.streaming import archive
from quayside.streaming.topics import KafkaTopic

# JDBC properties come from environment variables to keep credentials out of process listings.
JDBC_VARIABLES = {
    "user": "QUAYSIDE_JDBC_USER",
    "password": "QUAYSIDE_JDBC_PASSWORD",
    "driver": "QUAYSIDE_JDBC_CLASS",
}

# Each parameter of a command function, except spark, maps to the CLI option of the same name.
OPTIONS = {
    "warehouse": {"help": "folder of the tables, exports and stream positions"},
    "stage": {"help": "folder of the files to read"},
    "database": {"help": "JDBC URL; see " + ", ".join(JDBC_VARIABLES.values())},
    "topic": {"help": "Kafka topic, as host:port[,host:port]/name"},
    "ip_locations": {"help": "Parquet table of address ranges"},
    "changes": {"help": "folder of Parquet files of store changes"},
    "datasets": {"help": "folder that has one subfolder per dataset"},
    "file_format": {"help": "format of the datasets"},
    "every": {
        "help": "keep running at an interval such as '5 minutes'; else catch up once"
    },
    "run_id": {"help": "name of this run, the same for each retry of it"},
    "prefix": {"help": "read only files whose path starts with this"},
    "pattern": {"help": "read only files in whose path this regular expression occurs"},
    "names": {"help": "read only these files", "nargs": "+"},
    "name": {"help": "name of the query"},
    "inputs": {"help": "folder of the Parquet inputs"},
    "output": {"help": "new folder for the result, as Parquet"},
    "table": {"help": "name of the table"},
    "catalog": {"help": "name of the catalog database"},
    "exact": {
        "help": "escape so that every value reads back as it is",
        "action": "store_true",
    },
    "text": {"help": "text that marks a document as a test record"},
    "gamer": {"help": "exact name of the gamer"},
    "column": {"help": "name of the column"},
    "truncate": {
        "help": "empty the table and its load history first",
        "action": "store_true",
    },
    "on_error": {
        "help": "what a bad line keeps out",
        "type": OnError,
        "choices": list(OnError),
    },
    "keep_days": {"help": "days for which landed rows are kept", "type": int},
    "at": {
        "help": "an instant in UTC, as 2024-03-25T12:00:00",
        "type": datetime.fromisoformat,
    },
}

COMMANDS: dict[str, Callable] = {}


def command(job: Callable) -> Callable:
    COMMANDS[job.__name__.replace("_", "-")] = job
    return job


@command
def game_merge(warehouse, stage, ip_locations, run_id):
    """Load new game logs, then merge all raw events into the enriched table."""
    games.load_and_merge(warehouse, stage, ip_locations, run_id)


@command
def game_stream(warehouse, stage, ip_locations, every=None):
    """Ingest new game logs and incrementally merge their events into the enriched table."""
    return games.stream_and_merge(warehouse, stage, ip_locations, every)


@command
def game_ingest(warehouse, stage, every=None):
    """Ingest new game logs into a typed landing table with file lineage."""
    return games.auto_ingest(warehouse, stage, every)


@command
def game_enrich(warehouse, ip_locations, every=None):
    """Merge the events loaded by game-ingest into the enriched table."""
    return games.merge_ingested(warehouse, ip_locations, every)


@command
def game_reconcile(warehouse, stage):
    """Reconcile row counts per log file across the stage and the raw and enriched tables."""
    return games.reconcile(warehouse, stage)


@command
def game_purge_raw(warehouse, text):
    """Delete the raw game logs that contain the given text."""
    games.purge_raw(warehouse, text)


@command
def game_purge_gamer(warehouse, gamer):
    """Back up the enriched table and delete one gamer's rows from it."""
    games.purge_gamer(warehouse, gamer)


@command
def card_refine(warehouse, stage, pattern=cards.FILE_PATTERN, every=None):
    """Ingest new card files and refine their transactions."""
    return cards.stream_and_refine(warehouse, stage, pattern, every)


@command
def card_purge(warehouse, keep_days=14):
    """Delete already refined rows past the retention period from the card landing table."""
    cards.purge_landing(warehouse, _utc_now(), keep_days)


@command
def land_files(warehouse, stage, every=None):
    """Copy new files unchanged into the landing zone."""
    return archive.land_files(warehouse, stage, every)


@command
def device_shred(warehouse, stage, prefix="", pattern=None, names=None):
    """Load new telemetry files and rebuild the events table."""
    devices.load_and_flatten(
        warehouse, stage.select(prefix, pattern=pattern, names=names)
    )


@command
def incident_load(
    warehouse,
    stage,
    table=incidents.TABLE_NAME,
    truncate=False,
    on_error=OnError.SKIP_FILE,
):
    """Load incident CSV files with strict validation."""
    return incidents.load_incidents(warehouse, stage, table, truncate, on_error)


@command
def incident_unload(warehouse, table=incidents.TABLE_NAME, exact=False):
    """Export the incident table as CSV."""
    return incidents.unload_incidents(warehouse, table, exact)


@command
def member_history(warehouse, datasets, file_format="json", database=None):
    """Join the legislator datasets and write the history as partitioned output and flat tables."""
    catalog = Catalog.create(warehouse.spark, "legislators")
    for name in members.DATASETS:
        catalog.register(name, f"{datasets}/{name}", file_format)
    history_df = members.build_history(warehouse, catalog).read()
    members.write_by_organization(warehouse, history_df)
    members.write_relational(database or warehouse, history_df)


@command
def athlete_clean(database, table):
    """Clean a database table of athlete entries and load the result into clean_athletes."""
    athletes.clean_and_load(database.table(table), database)


@command
def snapshot(warehouse, database, table):
    """Export a database table as gzip CSV to a timestamped directory."""
    athletes.snapshot(database.table(table), warehouse.root, table, _utc_now())


@command
def toll_consolidate(warehouse, stage):
    """Consolidate the three files in each toll directory into CSV."""
    tolls.consolidate_folders(warehouse, stage)


@command
def toll_consume(warehouse, topic, database=None, every=None):
    """Append a topic's toll messages to the toll table."""
    return tolls.consume_messages(
        warehouse, topic.stream(warehouse.spark), database, every
    )


@command
def toll_count(warehouse, every=None):
    """Update the hourly counts with new rows from the toll table."""
    return tolls.stream_hourly_counts(warehouse, every)


@command
def toll_publish(warehouse, topic=None, every=None):
    """Publish the toll table's new rows as messages."""
    return tolls.publish_messages(warehouse, topic, every)


@command
def access_load(warehouse, stage, database=None):
    """Load new web access logs."""
    return servers.load_access_logs(warehouse, stage, database)


@command
def visitor_export(warehouse, stage):
    """Export timestamps and visitor ids from web access logs."""
    servers.export_visitors(warehouse, stage)


@command
def account_extract(warehouse, stage, database=None):
    """Extract the accounts of all hosts to CSV and the users table."""
    servers.extract_accounts(warehouse, stage, database)


@command
def sensor_stats(warehouse, stage, every=None):
    """Update the statistics of the sensors whose logs have changed."""
    streaming_query = sensors.track_sensors(warehouse, stage, every=every)
    return streaming_query or sensors.read_current_stats(warehouse)


@command
def store_apply(warehouse, changes, every=None):
    """Merge new store change records into the latest-changes table."""
    changes_df = warehouse.spark.readStream.schema(stores.CHANGES_SCHEMA).parquet(
        changes
    )
    return stores.apply_changes(warehouse, changes_df, every)


@command
def store_backup(warehouse, changes, at):
    """Write a point-in-time snapshot of the stores to the backup table."""
    stores.back_up(warehouse, warehouse.spark.read.parquet(changes), at)


@command
def store_restore(warehouse, changes, at, column="s_manager"):
    """Rebuild the store table and backfill a column's nulls from just before the given time."""
    changes_df = warehouse.spark.read.parquet(changes)
    stores.rebuild_stores(warehouse, changes_df)
    stores.restore_column(warehouse, stores.STORE_LOG.before(changes_df, at), column)


@command
def crawl(stage, warehouse, catalog="crawled"):
    """Crawl a directory of mixed files into catalog tables and list their columns."""
    return crawler.crawl(
        stage.lines(), warehouse, Catalog.create(warehouse.spark, catalog)
    )


@command
def query(spark, name, inputs, output=None):
    """Run a named query on a directory of Parquet inputs and show or write the result."""
    queries_by_name = find_queries()
    if name not in queries_by_name:
        raise SystemExit(f"There is no query {name}; the command 'queries' lists them")
    result_df = queries_by_name[name](spark, inputs)
    return result_df if output is None else result_df.write.parquet(output)


@command
def queries():
    """List the queries and what they return."""
    summaries = {
        name: func.__doc__.splitlines()[0] for name, func in find_queries().items()
    }
    return "\n".join(f"{name}: {summary}" for name, summary in summaries.items())


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quayside", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name == "spark":
                subparser.set_defaults(spark=None)
                continue
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = COMMANDS[options.pop("command")]
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    result = job(**{name: _open(name, value) for name, value in options.items()})
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(200, truncate=False)
    elif result is not None:
        print(result)


def _open(option: str, value):
    """Resolve a CLI option value to the object that the command expects."""
    spark = SparkSession.getActiveSession() or build_session()
    match option:
        case "spark":
            return spark
        case "warehouse":
            return Warehouse(spark, value)
        case "stage":
            return FolderStage(spark, value)
        case "ip_locations":
            return spark.read.parquet(value)
        case "topic":
            return KafkaTopic(*value.rsplit("/", 1))
        case "database":
            properties = {
                key: os.environ.get(env_var) for key, env_var in JDBC_VARIABLES.items()
            }
            return Database(
                spark, value, {key: val for key, val in properties.items() if val}
            )
    return value


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


if __name__ == "__main__":
    main()
