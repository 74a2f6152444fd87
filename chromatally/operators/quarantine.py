"""Classify rasters as accepted or quarantined, retaining their pixel data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromatally.functions.validity import raster_validation_error


def with_validation_verdict(rasters: DataFrame) -> DataFrame:
    """Add ``actual_bytes``, the validation failure ``reason`` (null if valid) and the resulting ``verdict``."""
    validated = rasters.withColumns(
        {
            "actual_bytes": F.length("pixels").cast("bigint"),
            "reason": raster_validation_error(),
        }
    )
    return validated.withColumn(
        "verdict", F.when(F.isnull("reason"), "accepted").otherwise("quarantined")
    )
