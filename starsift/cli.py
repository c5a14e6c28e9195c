"""List jobs, run a job, or import raw files into a data directory."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from starsift.catalog import discover_jobs, get_job_settings
from starsift.plans import importing
from starsift.session import build_session
from starsift.storage import store


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)


def add_job_commands(
    subparsers, catalog: Mapping[str, Callable[..., DataFrame]]
) -> None:
    """Register the ``list`` and ``run`` subcommands for the jobs in ``catalog``."""
    list_parser = subparsers.add_parser("list", help="describe every job")
    list_parser.set_defaults(command=_list_jobs, catalog=catalog)

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.set_defaults(command=_run_job, catalog=catalog)
    run_parser.add_argument("job", choices=list(catalog), metavar="JOB")
    run_parser.add_argument("data_dir", help="the folder of the input tables")
    run_parser.add_argument(
        "settings", nargs="*", type=_parse_setting, metavar="NAME=VALUE"
    )
    run_parser.add_argument(
        "--save", metavar="PATH", help="write the result instead of showing it"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    add_job_commands(subparsers, discover_jobs())

    import_parser = subparsers.add_parser(
        "import", help="build input tables from plain files"
    )
    import_parser.set_defaults(command=_import_data)
    import_parser.add_argument("data_dir", help="the folder for the new tables")
    import_parser.add_argument(
        "--workbooks", metavar="PATH", help="XLSX files of reviews"
    )
    import_parser.add_argument(
        "--vectors", metavar="PATH", help="binary files of word vectors"
    )
    for kind in importing.LIST_KINDS:
        import_parser.add_argument(
            f"--{kind}", metavar="PATH", help=f"CSV lists of the kind {kind}"
        )
    return parser


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse a ``NAME=VALUE`` setting, decoding the value as JSON and falling back to a string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in options.catalog.items():
        print(
            name,
            *(
                f"[{setting}={default}]"
                for setting, default in get_job_settings(job).items()
            ),
        )
        print(f"    {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = options.catalog[options.job]
    settings = dict(options.settings)
    unknown_settings = set(settings) - set(get_job_settings(job))
    if unknown_settings:
        raise SystemExit(
            f"{options.job} has no setting {', '.join(sorted(unknown_settings))}"
        )
    result_df = job(build_session(), options.data_dir, **settings)
    if options.save:
        store(result_df, options.save)
    else:
        result_df.show(30, truncate=60)


def _import_data(options: argparse.Namespace) -> None:
    spark = build_session()
    list_paths = {
        kind: path for kind in importing.LIST_KINDS if (path := getattr(options, kind))
    }
    importing.import_lists(spark, list_paths, options.data_dir)
    if options.workbooks:
        importing.import_workbooks(spark, options.workbooks, options.data_dir)
    if options.vectors:
        importing.import_vectors(spark, options.vectors, options.data_dir)
