"""Command-line interface. The Spark master and resources are configured through ``spark-submit``."""

import argparse
import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from chromatally import catalogue
from chromatally.functions.paths import DEFAULT_PATTERN
from chromatally.operators.audit import reconcile
from chromatally.operators.cards import NOISE_PERCENT
from chromatally.operators.coverage import DEFAULT_TOP_COLOURS
from chromatally.plans.cards import draw_cards, build_sample_recipes, save_cards
from chromatally.plans.coverage import find_files, format_report, load, run_coverage_job
from chromatally.plans.resumable import DEFAULT_INSTALMENTS, ResumableCoverage
from chromatally.session import start_session
from chromatally.streaming.archive import DirectoryWatcher, FileIngest

Command = Callable[[SparkSession, Namespace], int]

SUCCESS, FAILURE, UNFINISHED = 0, 1, 3


def analyse(spark: SparkSession, options: Namespace) -> int:
    """Count the colours of a directory of images."""
    run = run_coverage_job(
        spark,
        options.input_path,
        options.output_path,
        options.top_colours,
        options.reduce_colours,
        options.file_pattern,
        options.wildcards,
        options.read_tiff,
    )
    if not run.files_found:
        return FAILURE
    if options.list_images:
        _print_rows(run.tables.per_image_stats)
        _print_rows(run.tables.failed_images)
    print(format_report(run.top_colours))
    return SUCCESS


def resume(spark: SparkSession, options: Namespace) -> int:
    """Count colours in instalments, resuming from where the previous run stopped."""
    files = find_files(
        spark, options.input_path, options.file_pattern, options.wildcards
    )
    job = ResumableCoverage(spark, options.output_path, options.reduce_colours)
    return (
        SUCCESS
        if job.run(
            files, options.instalments, options.stop_after, options.retry_unreadable
        )
        else UNFINISHED
    )


def watch(spark: SparkSession, options: Namespace) -> int:
    """Ingest new images from a directory into the stored results."""
    job = FileIngest(spark, options.output_path, options.file_pattern)
    watcher = DirectoryWatcher(options.directory, job)
    watcher.look()
    while options.every:
        time.sleep(options.every)
        watcher.look()
    job.result().show(truncate=False)
    return SUCCESS


def verify(spark: SparkSession, options: Namespace) -> int:
    """Check that the stored tables of an analysis are consistent with each other."""
    checks = sorted(reconcile(load(spark, options.output_path)).collect())
    for check in checks:
        print(f"{check.subject}: {check.mismatches} of {check.checked} disagree")
    return FAILURE if any(check.mismatches for check in checks) else SUCCESS


def sample_cards(spark: SparkSession, options: Namespace) -> int:
    """Draw five test cards with known colours."""
    cards_df = draw_cards(
        build_sample_recipes(spark), options.noise_percent, options.seed
    )
    saved_df = save_cards(cards_df, options.folder, options.format)
    print(*sorted(row.image_path for row in saved_df.collect()), sep="\n")
    return SUCCESS


def job(spark: SparkSession, options: Namespace) -> int:
    """Run a job on the archive's tables and show the first rows of its result."""
    catalogue.run_job(spark, options.name, options.data_dir, options.output_path).show(
        options.show, truncate=60
    )
    return SUCCESS


def _print_rows(df: DataFrame) -> None:
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def _format_job_list() -> str:
    lines = []
    for topic, jobs in catalogue.JOBS_BY_TOPIC.items():
        lines += [
            "",
            f"{topic}:",
            *(
                f"  {func.__name__:28} {catalogue.get_job_description(func)}"
                for func in jobs
            ),
        ]
    return "\n".join(lines)


def interval(text: str) -> float:
    """Parse an interval such as ``1 minute`` or ``30 seconds`` into seconds."""
    number, unit = text.split()
    return timedelta(**{unit.removesuffix("s") + "s": float(number)}).total_seconds()


def _add_input_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "input_path", help="a directory of images, or a .parquet table of image files"
    )
    parser.add_argument(
        "--wildcards",
        action="store_true",
        help="take input_path as a pattern for many directories",
    )


def _add_pattern_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--file-pattern",
        default=DEFAULT_PATTERN,
        help="files to take besides .png, .jpeg, .gif and .bmp, such as '*/*.jpg' (default: %(default)s)",
    )


def _add_quantisation_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--reduce-colours",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="floor channels to multiples of 16 (the default), or count exact colours",
    )


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse CLI arguments. The result's ``command(spark, options)`` runs the subcommand and returns its exit status."""
    root_parser = ArgumentParser(
        "chromatally", description="Colour statistics for image collections."
    )
    subparsers = root_parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(command: Command, epilog: str | None = None) -> ArgumentParser:
        parser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        parser.set_defaults(command=command)
        return parser

    parser = add_command(analyse)
    _add_input_arguments(parser)
    parser.add_argument(
        "output_path",
        nargs="?",
        help="where to write the result tables; without it, none is stored",
    )
    parser.add_argument(
        "--top-colours",
        type=int,
        default=DEFAULT_TOP_COLOURS,
        metavar="N",
        help="rows in the report",
    )
    parser.add_argument(
        "--list-images",
        action="store_true",
        help="also print each image's pixels, or why it failed",
    )
    parser.add_argument(
        "--read-tiff",
        action="store_true",
        help="decode TIFF files too; list them by --file-pattern",
    )
    _add_pattern_argument(parser)
    _add_quantisation_argument(parser)

    parser = add_command(
        resume, f"The exit status is {UNFINISHED} while files are left."
    )
    _add_input_arguments(parser)
    parser.add_argument(
        "output_path", help="where progress is kept and the result tables are written"
    )
    parser.add_argument(
        "--instalments",
        type=int,
        default=DEFAULT_INSTALMENTS,
        metavar="N",
        help="parts to cut the remaining work into",
    )
    parser.add_argument(
        "--stop-after", type=int, metavar="N", help="instalments to do in this call"
    )
    parser.add_argument(
        "--retry-unreadable", action="store_true", help="try the unreadable files again"
    )
    _add_pattern_argument(parser)
    _add_quantisation_argument(parser)

    parser = add_command(watch)
    parser.add_argument("directory", help="where whole image files are moved to")
    parser.add_argument("output_path", help="where progress and results are kept")
    parser.add_argument(
        "--every",
        type=interval,
        metavar="INTERVAL",
        help='keep looking, such as every "1 minute"',
    )
    _add_pattern_argument(parser)

    parser = add_command(verify)
    parser.add_argument("output_path", help="where an analysis wrote its tables")

    parser = add_command(sample_cards)
    parser.add_argument("folder", help="where to put the files")
    parser.add_argument("--format", choices=("jpg", "png", "bmp"), default="jpg")
    parser.add_argument(
        "--noise-percent",
        type=int,
        default=NOISE_PERCENT,
        metavar="N",
        help="share of random pixels",
    )
    parser.add_argument("--seed", type=int, default=0)

    parser = add_command(job, _format_job_list())
    parser.add_argument(
        "name", choices=catalogue.JOBS, metavar="name", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", help="the folder that holds the input tables as NAME.parquet"
    )
    parser.add_argument(
        "output_path",
        nargs="?",
        help="where to store the job's tables and its whole answer",
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    return root_parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("chromatally").setLevel(logging.INFO)
    with start_session() as spark:
        return options.command(spark, options)
