"""Turn the monthly snapshots of a company registry into a lakehouse, and query it."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from firmlake import commands
from firmlake.operators.summary import DEFAULT_TARGET
from firmlake.plans.registry import LayerError
from firmlake.queries.catalog import all_queries, all_reports
from firmlake.session import build_session
from firmlake.storage.table import MissingTableError
from firmlake.streaming.job import BATCH_BYTES

log = logging.getLogger("firmlake")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command; the exit code is 0, or 1 if a layer failed or its input is missing."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if arguments.command == "queries":
        print(_describe_queries(arguments.name))
        return 0
    try:
        arguments.action(spark or build_session(dict(arguments.conf)), arguments)
    except (FileNotFoundError, MissingTableError) as error:
        log.error("%s", error)
        return 1
    except LayerError:
        log.exception("%s has failed", arguments.command)
        return 1
    return 0


def _describe_queries(wanted: str | None) -> str:
    """One query's whole description, or the first line of each."""
    if wanted:
        return inspect.getdoc(all_queries()[wanted])
    reports = all_reports()
    return "\n".join(
        f"{'*' if name in reports else ' '} {name:33}{inspect.getdoc(query).splitlines()[0]}"
        for name, query in all_queries().items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="firmlake", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    choices = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(
        action: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        text = action.__doc__
        added = choices.add_parser(name, help=text, description=text, parents=options)
        added.set_defaults(action=action)
        return added

    lake = _build_lake_options()
    inputs = _build_input_options()
    rules = _rules()
    output = _build_output_options()
    command(commands.run, lake, inputs, rules)
    command(commands.raw, lake, inputs, rules)
    command(commands.bronze, lake, rules).add_argument(
        "--landing", help="files unpacked elsewhere"
    )
    command(commands.silver, lake, rules)
    command(commands.gold, lake, rules)
    command(commands.publish_changes, lake)

    stream = command(commands.stream, lake)
    stream.add_argument("job", choices=commands.STREAM_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="a folder with a subfolder for each feed"
    )
    stream.add_argument(
        "--every", help="keep running, such as '5 minutes'; default: catch up, end"
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="the most a batch takes from a feed",
    )

    sql = command(commands.sql, lake, output)
    sql.add_argument("statement")
    sql.add_argument(
        "--gold-month", help="read the gold table as it was for this YYYY-MM"
    )
    command(commands.company, lake, output).add_argument("cnpj")

    command(commands.import_history, lake).add_argument(
        "source", help="a Parquet file or folder"
    )
    command(commands.recover_keys, lake)
    command(commands.repair_history, lake)
    command(commands.roll_back, lake).add_argument(
        "moment", type=_moment, help="ISO time, UTC"
    )
    command(commands.compact, lake)
    command(commands.cluster, lake)
    command(commands.status, lake)
    command(commands.unused, lake).add_argument(
        "--keep-versions", type=int, required=True
    )

    listing = choices.add_parser(
        "queries", help="List the ready-made queries; * marks reports."
    )
    listing.add_argument("name", nargs="?", choices=all_queries(), metavar="name")
    report = command(commands.report, lake, output)
    report.add_argument("name", choices=all_reports(), metavar="name")
    query = command(commands.query, output)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument(
        "--data", required=True, help="a folder of the registry's Parquet tables"
    )
    return parser


def _build_lake_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument("--lake", required=True, help="the lake's root folder")
    return options


def _build_input_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--downloads", help="a folder of YYYY-MM/*.zip")
    source.add_argument("--archives", help="a Parquet table with one archive per row")
    options.add_argument(
        "--source-url", help="where the archives came from, for the manifests"
    )
    return options


def _rules() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--run-time", type=_moment, help="the load time to record; default: now"
    )
    switches = {
        "--strict": "hold back every month that has a stopped delivery, and exit with 1",
        "--standard-quoting": "read doubled quotes and line breaks inside quoted fields",
        "--digits-only": "reject keys that aren't all digits",
        "--decimal-comma": "understand a capital written as 1.000,50",
        "--exact-capital": "keep capital to the cent instead of as a float",
        "--unmasked": "store partner documents unmasked",
        "--close-missing": "close the companies that a month lacks",
        "--exact-changes": "compare company attributes one by one instead of by hash",
    }
    for switch, meaning in switches.items():
        options.add_argument(switch, action="store_true", help=meaning)
    options.add_argument(
        "--target-size",
        default=DEFAULT_TARGET.size_code,
        help="the size code that doc_alvo asks for; default: %(default)s",
    )
    options.add_argument(
        "--target-partners-above",
        type=int,
        default=DEFAULT_TARGET.partners_above,
        help="doc_alvo asks for more partners than this; default: %(default)s",
    )
    return options


def _build_output_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--output", help="save the whole result in this new folder, as Parquet"
    )
    options.add_argument(
        "--rows", type=int, default=20, help="otherwise show this many rows"
    )
    return options


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value
