"""Jobs that audit the files in ``image_files``."""

from pyspark.sql import DataFrame, SparkSession

from chromatally.functions.paths import is_listed
from chromatally.operators import audit
from chromatally.plans.coverage import listed_files, run_coverage_job
from chromatally.sources.tables import read_table, repartition_if_needed, table_path
from chromatally.workspace import new_scratch_path


def file_format_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare extensions with detected formats to find misnamed files and images that the listing misses.

    Returns ``files``, ``listed_files``, ``total_bytes`` and ``largest_bytes`` per ``extension`` and ``file_format``.
    The format is detected from magic bytes; no files are decoded.
    """
    return audit.summarise_formats(read_table(spark, data_dir, "image_files"))


def folder_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count seen, listed, decoded and failed files, along with pixels, per folder and in total.

    The grand total row has a null ``folder``. ``deliveries`` includes duplicate rows; the other metrics cover distinct
    files. Every listed file counts as either decoded or failed.
    """
    return audit.summarise_folders(
        repartition_if_needed(read_table(spark, data_dir, "image_files"))
    )


def image_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, bytes, pixels and result rows by format and image size, for sizing executors and storage.

    Returns one row per ``file_format`` and order of magnitude of the pixel count. Includes only listed files that
    decode successfully.
    """
    return audit.summarise_sizes(listed_files(spark, data_dir))


def partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, failures, bytes and pixels per decoding task, for tuning the input split size.

    Partitioning depends on the Spark session, but the totals across partitions do not.
    """
    return audit.summarise_partitions(
        repartition_if_needed(read_table(spark, data_dir, "image_files")).where(
            is_listed()
        )
    )


def result_reconciliation(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run the coverage job, then reconcile its output tables for every image and every colour.

    Returns one row for images and one for colours, each with ``checked`` and ``mismatches`` counts.
    """
    output_path = output_path or new_scratch_path(spark, "coverage")
    return audit.reconcile(
        run_coverage_job(spark, table_path(data_dir, "image_files"), output_path).tables
    )
