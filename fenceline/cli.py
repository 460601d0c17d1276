"""Command-line interface for listing jobs and running one on a source directory."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from fenceline import plans, streaming
from fenceline.session import build_session
from fenceline.sources.outputs import OutputFolder

# Each option is exposed only for jobs that have a parameter of the same name.
_JOB_CLI_OPTIONS = {
    "cache_dir": {"help": "folder of the extract's CSV cache"},
    "refresh": {
        "action": "store_true",
        "help": "rebuild the cache even if it is complete",
    },
    "seed": {"type": int, "help": "seed of the random choice"},
    "files_per_batch": {
        "type": int,
        "help": "number of source files in one batch of the stream",
    },
    "preparation_file": {
        "help": "preparation.json of an earlier run of prepare_customers"
    },
    "tokenizer_dir": {
        "help": "folder of the vocabulary files, by default TOKENIZER_DIR"
    },
}


def discover_jobs(
    packages: Sequence[ModuleType] = (plans, streaming)
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs exported by the packages, keyed by name."""
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fenceline", description="Run a job on a folder of source tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.add_argument("source_dir", help="folder with the source tables")
        subparser.add_argument(
            "--output-dir", help="folder for the job's outputs and its result"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit has set one"
        )
        for parameter in (
            inspect.signature(job).parameters.keys() & _JOB_CLI_OPTIONS.keys()
        ):
            option = "--" + parameter.replace("_", "-")
            subparser.add_argument(
                option, default=argparse.SUPPRESS, **_JOB_CLI_OPTIONS[parameter]
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    packages: Sequence[ModuleType] = (plans, streaming),
) -> None:
    """Run the selected job, write its output as ``result`` if ``--output-dir`` is set, and show the first rows."""
    args = _build_parser(discover_jobs(packages)).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("fenceline").setLevel(logging.INFO)

    job = discover_jobs(packages)[args.job]
    job_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in inspect.signature(job).parameters
    }
    spark = build_session(args.master)
    result = job(spark, **job_kwargs)
    if args.output_dir:
        result = OutputFolder(spark, args.output_dir).write("result", result)
    result.show()
