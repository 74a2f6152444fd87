"""Java UDFs that decode and encode images in the executor JVMs.

Spark's ``image`` data source uses the same codecs, but it cannot decode a binary column and it silently accepts
truncated JPEGs. ``ImageCodec.java`` exposes them as strict UDFs instead. It is compiled once per application by
Janino, which is bundled with Spark, and distributed as a jar, so no node needs a JDK or an imaging library.
"""

import functools
import io
import zipfile
from importlib import resources

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from chromatally.functions.colour import validate_step
from chromatally.functions.columns import ColumnOrName
from chromatally.functions.histogram import HISTOGRAM_TYPE
from chromatally.sources import hadoop
from chromatally.workspace import new_scratch_path

MAX_STRIP_BYTES_KEY = "spark.chromatally.maxStripBytes"

# Decoding restarts for every strip, so strips are as large as possible, capped at this size and 1/8 of the heap.
DEFAULT_STRIP_BYTES = 1 << 30

_ERROR_FIELDS = "reason:string,cause:string"

# UDF name -> (nested class in ImageCodec, return type).
_JAVA_UDFS = {
    "chromatally_measure": ("Measure", f"struct<{_ERROR_FIELDS},total_pixels:int>"),
    "chromatally_decode": (
        "Decode",
        f"struct<{_ERROR_FIELDS},height:int,width:int,rgb_pixels:binary>",
    ),
    "chromatally_count": (
        "Count",
        f"struct<{_ERROR_FIELDS},total_pixels:int,histogram:{HISTOGRAM_TYPE}>",
    ),
    "chromatally_encode": ("Encode", "binary"),
}


def measure_image(
    spark: SparkSession, content: ColumnOrName, file_format: ColumnOrName
) -> Column:
    """Read the entire first frame and return ``(reason, cause, total_pixels)``. ``reason`` is null for a valid file."""
    return _call_image_udf(spark, "chromatally_measure", content, file_format)


def decode_image(
    spark: SparkSession, content: ColumnOrName, file_format: ColumnOrName
) -> Column:
    """Decode an image to ``(reason, cause, height, width, rgb_pixels)``. Raises for a valid image larger than 2 GB."""
    return _call_image_udf(spark, "chromatally_decode", content, file_format)


def count_image(
    spark: SparkSession, content: ColumnOrName, file_format: ColumnOrName, step: int
) -> Column:
    """Count pixels per colour, quantised by ``step``, and return ``(reason, cause, total_pixels, histogram)``."""
    return _call_image_udf(
        spark, "chromatally_count", content, file_format, F.lit(validate_step(step))
    )


def _call_image_udf(
    spark: SparkSession,
    udf_name: str,
    content: ColumnOrName,
    file_format: ColumnOrName,
    *extra_args: Column,
) -> Column:
    register_codecs(spark)
    strip_bytes = min(
        int(spark.conf.get(MAX_STRIP_BYTES_KEY, str(DEFAULT_STRIP_BYTES))),
        DEFAULT_STRIP_BYTES,
    )
    return F.call_udf(udf_name, content, file_format, F.lit(strip_bytes), *extra_args)


def encode_image(
    spark: SparkSession,
    height: ColumnOrName,
    width: ColumnOrName,
    rgb_pixels: ColumnOrName,
    file_format: str,
) -> Column:
    """Encode RGB pixels as ``jpg``, ``png``, ``bmp`` or ``tiff`` bytes. JPEG uses quality 75 with 4:2:0 chroma."""
    register_codecs(spark)
    return F.call_udf(
        "chromatally_encode", height, width, rgb_pixels, F.lit(file_format)
    )


@functools.cache
def register_codecs(spark: SparkSession) -> None:
    """Compile ``ImageCodec.java`` and register its UDFs with the session."""
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(
        resources.files(__package__).joinpath("ImageCodec.java").read_text("utf-8")
    )
    jar_path = new_scratch_path(spark, "image-codec") + ".jar"
    hadoop.write_bytes(spark, jar_path, _build_jar(compiler))
    spark.sql(f'ADD JAR "{hadoop.to_uri(spark, jar_path)}"')
    for udf_name, (class_name, return_ddl) in _JAVA_UDFS.items():
        java_udf = (
            compiler.getClassLoader()
            .loadClass(f"chromatally.ImageCodec${class_name}")
            .newInstance()
        )
        return_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(return_ddl)
        spark._jsparkSession.udf().register(udf_name, java_udf, return_type)


def _build_jar(compiler: JavaObject) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as jar:
        for class_name, bytecode in compiler.getBytecodes().items():
            jar.writestr(class_name.replace(".", "/") + ".class", bytecode)
    return buffer.getvalue()
