"""File system operations missing from the DataFrame API, using the session's Hadoop configuration."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, in the format used by Spark's file sources."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified, percent-encoded URI."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching ``pattern``. Intended for table directories; do not use it to list images."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file. Intended for small files."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a directory named ``prefix`` plus a random suffix, yield its path, and delete it on exit."""
    path = f"{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def estimate_row_groups(df: DataFrame) -> int:
    """Estimate the number of Parquet row groups that ``df`` scans from the footer of its first input file."""
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return 0
    parquet = spark._jvm.org.apache.parquet.hadoop
    first_path = getattr(spark._jvm, _HADOOP_PATH_CLASS)(
        spark._jvm.java.net.URI(files[0])
    )
    input_file = parquet.util.HadoopInputFile.fromPath(
        first_path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return len(files) * reader.getRowGroups().size()
