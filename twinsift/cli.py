"""Command-line interface. Arguments are validated before Spark starts."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from twinsift.plans.index import SignatureIndex
from twinsift.plans.reports import report_on_files, store_similar_pairs
from twinsift.plans.resumable import STAGES, ResumableRun
from twinsift.queries.catalogue import get_all_queries
from twinsift.session import session_builder
from twinsift.settings import Settings
from twinsift.sources.store import Store


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise argparse.ArgumentTypeError(f"expected true or false, not {text!r}")
    return text.lower() == "true"


# Type and help text for each setting, in the argument order of the ``report`` command.
_SETTINGS = {
    "separator": (str, "the text between two words"),
    "threshold": (float, "the least score of a match"),
    "shingle_size": (int, "words per shingle"),
    "hash_count": (int, "positions per signature"),
    "band_size": (int, "positions per band"),
    "do_jaccard": (_parse_bool, "true to also search by exact Jaccard similarity"),
    "do_all_minhash": (
        _parse_bool,
        "true to also search by estimate, with no loss from banding",
    ),
    "wide_hashes": (
        _parse_bool,
        "true for 64-bit hashes, which very large corpora need",
    ),
    "regex": (_parse_bool, "true to read the separator as a regular expression"),
}
_REPORT_OPTIONS = ["wide_hashes", "regex"]
_BANDING_SETTINGS = [name for name in _SETTINGS if not name.startswith("do_")]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and print its output directory."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return
    try:
        settings = Settings(
            **{
                field.name: getattr(args, field.name)
                for field in fields(Settings)
                if field.name in args
            }
        )
    except ValueError as exc:
        parser.error(str(exc))
    print(args.run(spark or session_builder().getOrCreate(), args, settings))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="twinsift", description="Find near-duplicate texts with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, summary: str, options: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--output", required=True, help="the folder for the result"
        )
        for option in options:
            arg_type, help_text = _SETTINGS[option]
            flag = f"--{option.replace('_', '-')}"
            default = getattr(Settings, option)
            subparser.add_argument(
                flag,
                type=arg_type,
                default=default,
                help=f"{help_text} (default: {default!r})",
            )
        return subparser

    def add_table_args(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser.add_argument("table", help="a Parquet table")
        subparser.add_argument("id_col", help="its id column")
        subparser.add_argument("text_col", help="its text column")
        return subparser

    report = add_command(
        "report",
        _run_report,
        "compare the lines of text files and write a text report",
        _REPORT_OPTIONS,
    )
    report.add_argument(
        "input",
        help="a text file or a folder of them, with an id and words on each line",
    )
    for name, (arg_type, help_text) in _SETTINGS.items():
        if name not in _REPORT_OPTIONS:
            report.add_argument(name, type=arg_type, help=help_text)
    report.add_argument(
        "write_coefficients",
        type=_parse_bool,
        help="true to also store the hash coefficients",
    )

    staged = add_command(
        "staged",
        _run_stages,
        "band text files in stages that a rerun reuses",
        _BANDING_SETTINGS,
    )
    staged.add_argument("input", help="a text file or a folder of them")
    staged.add_argument("--stop-after", choices=STAGES, default="matches")

    add_table_args(
        add_command(
            "table",
            _run_table,
            "compare the texts of a table and store the pairs",
            list(_SETTINGS),
        )
    )
    add_table_args(
        add_command(
            "index", _run_index, "build a signature index of a table", _BANDING_SETTINGS
        )
    )
    add_table_args(
        add_command(
            "merge",
            _run_merge,
            "merge a table of puts and deletes into an index",
            _BANDING_SETTINGS,
        )
    )
    probe = add_table_args(
        add_command(
            "probe",
            _run_probe,
            "look up the texts of a table in an index",
            _BANDING_SETTINGS,
        )
    )
    probe.add_argument("--index", required=True, help="the folder of the index")

    query = add_command(
        "query", _run_query, "run a ready-made query over a folder of tables"
    )
    query.add_argument(
        "name",
        choices=get_all_queries(),
        metavar="name",
        help="one of the names that 'list' prints",
    )
    query.add_argument("data_dir", help="the folder of Parquet tables")
    subparsers.add_parser("list", help="list the ready-made queries")
    return parser


def _run_report(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> str:
    report_on_files(spark, args.input, args.output, settings, args.write_coefficients)
    return Store(spark, args.output).path("report")


def _run_stages(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> str:
    ResumableRun(spark, args.input, args.output, settings).run(args.stop_after)
    return Store(spark, f"{args.output}/{args.stop_after}").path("rows")


def _run_table(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> str:
    store_similar_pairs(
        spark.read.parquet(args.table),
        args.id_col,
        args.text_col,
        args.output,
        settings,
    )
    return Store(spark, args.output).path("pairs")


def _run_index(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> str:
    SignatureIndex(spark, args.output, settings).build(_read_texts(spark, args))
    return args.output


def _run_merge(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> str:
    SignatureIndex(spark, args.output, settings).merge(
        _read_texts(spark, args, "op", "changed_at", "change_id")
    )
    return args.output


def _run_probe(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> str:
    return _write_result(
        SignatureIndex(spark, args.index, settings).probe(_read_texts(spark, args)),
        args.output,
    )


def _run_query(
    spark: SparkSession, args: argparse.Namespace, _settings: Settings
) -> str:
    query = get_all_queries()[args.name]
    query_kwargs = (
        {"work_dir": f"{args.output}/work"}
        if "work_dir" in inspect.signature(query).parameters
        else {}
    )
    return _write_result(query(spark, args.data_dir, **query_kwargs), args.output)


def _read_texts(
    spark: SparkSession, args: argparse.Namespace, *extra_cols: str
) -> DataFrame:
    df = spark.read.parquet(args.table)
    return df.select(
        df[args.id_col].cast("string").alias("id"),
        df[args.text_col].alias("body"),
        *extra_cols,
    )


def _write_result(result: DataFrame, output_dir: str) -> str:
    with Store(result.sparkSession, output_dir).replace() as writer:
        writer.write("result", result)
        return writer.path("result")
