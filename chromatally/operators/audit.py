"""Audit summaries of the archive's contents and processing outcomes, and reconciliation of the result tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromatally.functions.paths import DEFAULT_PATTERN, extension, file_name, is_listed
from chromatally.functions.validity import file_format
from chromatally.operators.coverage import ColourTables
from chromatally.operators.decoding import count_file_colours, get_decode_outcomes


def summarise_formats(
    files: DataFrame, file_pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Summarise distinct file counts and byte sizes by extension and detected format."""
    file_metadata = files.select(
        "image_path", "byte_length", file_format().alias("file_format")
    ).distinct()
    return file_metadata.groupBy(
        extension(file_name()).alias("extension"), "file_format"
    ).agg(
        F.count("*").alias("files"),
        F.count_if(is_listed(file_pattern)).alias("listed_files"),
        F.sum("byte_length").alias("total_bytes"),
        F.max("byte_length").alias("largest_bytes"),
    )


def summarise_folders(
    files: DataFrame, file_pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Count files seen, listed, failed and decoded per folder, and add a grand total row with a null folder."""
    listed = F.col("listed")
    flagged_files = files.withColumn("listed", is_listed(file_pattern))
    outcomes = get_decode_outcomes(
        flagged_files.withColumn("image_bytes", F.when(listed, F.col("image_bytes"))),
        "folder",
        "listed",
    )
    distinct_outcomes = outcomes.groupBy(
        "image_path", "folder", "listed", "total_pixels"
    ).count()
    folder_stats = distinct_outcomes.groupBy("folder").agg(
        F.sum("count").alias("deliveries"),
        F.count("*").alias("files_seen"),
        F.count_if(listed).alias("files_listed"),
        F.count_if(listed & F.isnull("total_pixels")).alias("files_failed"),
        F.count("total_pixels").alias("files_decoded"),
        F.zeroifnull(F.sum("total_pixels")).alias("total_pixels"),
    )
    grand_total = folder_stats.agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in folder_stats.columns
            if name != "folder"
        )
    )
    return folder_stats.unionByName(grand_total, allowMissingColumns=True)


def summarise_sizes(files: DataFrame) -> DataFrame:
    """Summarise distinct decodable files by format and size bucket, including total bytes and detailed row counts.

    Each bucket ranges from ``pixels_from``, a power of ten, up to the next power of ten.
    """
    histograms = count_file_colours(files, "file_format", "byte_length").where(
        F.isnull("reason")
    )
    images = histograms.withColumn("colours", F.size("histogram"))
    size_bucket = F.rpad(
        F.lit("1"), F.length(F.col("total_pixels").cast("string")), "0"
    ).cast("bigint")
    return images.groupBy("file_format", size_bucket.alias("pixels_from")).agg(
        F.count("*").alias("files"),
        F.sum("byte_length").alias("total_bytes"),
        F.sum("total_pixels").alias("total_pixels"),
        F.max("total_pixels").cast("bigint").alias("largest_image"),
        F.sum("colours").alias("detailed_rows"),
    )


def summarise_partitions(files: DataFrame) -> DataFrame:
    """Summarise the decoding workload per partition, including duplicate rows, to reveal skew."""
    tagged_files = files.withColumns(
        {"partition_id": F.spark_partition_id(), "bytes_read": F.length("image_bytes")}
    )
    return (
        get_decode_outcomes(tagged_files, "partition_id", "bytes_read")
        .groupBy("partition_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.count("reason").alias("failures"),
            F.zeroifnull(F.sum("bytes_read")).alias("bytes_read"),
            F.zeroifnull(F.sum("total_pixels")).alias("pixels_decoded"),
            F.max("total_pixels").alias("largest_image"),
        )
    )


def reconcile(tables: ColourTables) -> DataFrame:
    """Reconcile the per-image and global tables of an analysis against its detailed table.

    Returns one row per ``subject`` (images and colours) with the number of keys ``checked``, the number of
    ``mismatches``, the smallest mismatched key as an ``example``, and the pixel total on each side. Missing rows,
    duplicate rows and images reported as both counted and failed are all mismatches.
    """
    failures = tables.failed_images.select("image_path")
    images = tables.per_image_stats.unionByName(failures, allowMissingColumns=True)
    by_image = _reconcile_totals(
        "images", tables.detailed_colours, images, "image_path", "pixel_count"
    )
    by_colour = _reconcile_totals(
        "colours",
        tables.detailed_colours,
        tables.global_colours,
        "hex_colour",
        "total_pixel_count",
    )
    return by_image.unionByName(by_colour)


def _reconcile_totals(
    subject: str, detailed: DataFrame, totals: DataFrame, join_key: str, count_col: str
) -> DataFrame:
    reported_totals = totals.groupBy(join_key).agg(
        F.count("*").alias("rows"), F.sum(count_col).alias("stated")
    )
    recomputed_totals = detailed.groupBy(join_key).agg(
        F.sum("pixel_count").alias("recounted")
    )
    is_mismatch = ~F.col("stated").eqNullSafe(F.col("recounted")) | ~F.col(
        "rows"
    ).eqNullSafe(1)
    return reported_totals.join(recomputed_totals, join_key, "full").agg(
        F.lit(subject).alias("subject"),
        F.count("*").alias("checked"),
        F.count_if(is_mismatch).alias("mismatches"),
        F.min(F.when(is_mismatch, F.col(join_key))).alias("example"),
        F.zeroifnull(F.sum("stated")).alias("stated_pixels"),
        F.zeroifnull(F.sum("recounted")).alias("recounted_pixels"),
    )
