"""CLI for the corpus jobs. Each job is a subcommand that exposes its parameters as options."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelwise.llm import jobs
from reelwise.session import build_session
from reelwise.sources.folders import Folder

COMMANDS = {
    "extract-text": jobs.page_texts,
    "quality": jobs.quality_verdicts,
    "duplicates": jobs.simhash_components,
    "contamination": jobs.benchmark_contamination,
    "secrets": jobs.secret_findings,
    "licenses": jobs.file_licenses,
    "toxicity": jobs.toxicity_scores,
    "likelihood": jobs.pseudo_likelihood_scores,
    "count-tokens": jobs.token_length_profile,
    "pack": jobs.packed_pieces,
}
OPTION_HELP = {
    "data_dir": "a folder of Parquet tables",
    "model_dir": "use the model in this folder, or save the new one there",
    "tokenizer_file": "a tokenizers file; by default the byte-level one in TOKENIZER_DIR",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result atomically."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    spark = SparkSession.getActiveSession() or build_session(f"reelwise {command}")
    output_folder = Folder(spark, options.pop("result"))
    if output_folder.exists():
        parser.error(f"{output_folder.path} already exists")
    output_folder.create(COMMANDS[command](spark, **options).write.parquet)


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = ArgumentParser(
        prog="reelwise.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for param in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                "--" + param.name.replace("_", "-"),
                required=param.default is param.empty,
                help=OPTION_HELP[param.name],
            )
        subparser.add_argument(
            "--result", required=True, help="the new Parquet folder to write"
        )
    return parser
