"""Corpus table loading, plus the cleaning and deduplication helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chromatally.sources.hadoop import escape_glob
from chromatally.sources.staging import stage
from chromatally.sources.tables import repartition_if_needed, table_path

# A word character is anything except ASCII whitespace.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the full ``documents``, ``pages`` or ``embeddings`` table."""
    return repartition_if_needed(
        spark.read.parquet(escape_glob(table_path(data_dir, table_name)))
    )


def sanitise_text(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name), F.lit(""))).alias(col_name)


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"{WORD_CHARACTER}+"), 0)


def digest(text: Column) -> Column:
    """Return the 16-byte MD5 digest of ``text``, which is wide enough to distinguish trillions of texts."""
    return F.unhex(F.md5(text))


def deduplicate_by_id(
    df: DataFrame, key_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per non-null ``key_col`` value, keeping the row with the greatest ``content_col``.

    Rows with a null key are dropped because they cannot be referenced. Duplicates are detected from the key column
    alone, so full rows are aggregated only for duplicate keys.
    """
    df = df.where(F.isnotnull(key_col))
    duplicates = stage(
        df.groupBy(key_col).count().where(F.col("count") > 1).select(key_col),
        "repeated-ids",
    )
    if not duplicates.count:
        return df
    dup_keys, row = duplicates.lookup, F.struct("*")
    join_condition = df[key_col] == dup_keys[key_col]
    max_row = F.max_by(row, F.struct(content_col, F.to_json(row)))
    deduped = (
        df.join(dup_keys, join_condition, "left_semi")
        .groupBy(key_col)
        .agg(max_row.alias("row"))
        .select("row.*")
    )
    return df.join(dup_keys, join_condition, "left_anti").union(deduped)
