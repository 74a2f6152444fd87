"""Jobs that run each corpus operator on its full table with production settings. Each takes ``(spark, data_dir)``.

For large outputs, such as token ids or payloads, the job returns lengths and digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chromatally.functions.columns import integer_divide
from chromatally.llm import warc
from chromatally.llm.arrays import ID_BYTES
from chromatally.llm.byte_bpe import encode_texts
from chromatally.llm.fuzzy_lines import remove_duplicate_lines
from chromatally.llm.licenses import scan_licenses
from chromatally.llm.near_duplicates import cluster_near_duplicates
from chromatally.llm.packing import split_documents, pack_pieces
from chromatally.llm.ppm import PpmModel
from chromatally.llm.quality import BASE_RULES, first_rejection, evaluate_documents
from chromatally.llm.tables import read_corpus
from chromatally.llm.token_files import read_token_files, write_token_files
from chromatally.llm.tokenising import resolve_vocabulary_path
from chromatally.llm.top_k import quantise_embeddings, top_inner_products
from chromatally.llm.unigrams import UnigramModel
from chromatally.sources.staging import stage
from chromatally.workspace import new_scratch_path

WORD_VOCABULARY_FILE = "word_bpe_49k.json"
BYTE_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def _n_tokens() -> Column:
    return integer_divide(F.octet_length("ids"), ID_BYTES).alias("n_tokens")


def token_files(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write all documents to token files with EOS id 2, then read back each one's offset, length and checksum."""
    output_dir = output_path or new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus(spark, data_dir),
        output_dir,
        resolve_vocabulary_path(WORD_VOCABULARY_FILE),
        end_id=2,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", _n_tokens(), F.crc32("ids").alias("ids_crc32")
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 4096-token sequences with EOS id 1, returning each piece's position and token checksum."""
    pieces = split_documents(
        docs, resolve_vocabulary_path(WORD_VOCABULARY_FILE), end_id=1
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`build_packing_plan` on all documents."""
    return build_packing_plan(read_corpus(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with their coverage and position in the text."""
    return scan_licenses(read_corpus(spark, data_dir))


def threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for each embedding whose id is divisible by 50."""
    vectors = stage(
        quantise_embeddings(read_corpus(spark, data_dir, "embeddings")), "vectors"
    ).rows
    return top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded bytes."""
    decoded = encode_texts(
        read_corpus(spark, data_dir),
        resolve_vocabulary_path(BYTE_VOCABULARY_FILE),
        round_trip=True,
    )
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return decoded.select("doc_id", _n_tokens(), *digests)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_corpus(spark, data_dir))


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the PPM (``score``) and word unigram (``base_score``) models.

    Both models are trained on all documents except a 10% holdout, selected by id checksum and flagged as ``held_out``.
    """
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    unigram_model = UnigramModel.train(docs.where(~held_out))
    ppm_model = PpmModel.train(docs.where(~held_out))
    base_scores = unigram_model.score(docs).withColumnRenamed(
        "log10_probability", "base_score"
    )
    return base_scores.join(ppm_model.score(docs), "doc_id").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram_model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        F.col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back through the index, and return each payload's size and SHA-1."""
    output_dir = output_path or new_scratch_path(spark, "warc")
    records = warc.read_records(
        warc.write_archives(read_corpus(spark, data_dir, "pages"), output_dir),
        output_dir,
    )
    size = F.octet_length("payload").cast("bigint")
    digest = F.sha1("payload")
    payload_stats = records.select(
        "page_id",
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        "refers_to",
    )
    return warc.resolve_revisits(payload_stats, "payload_bytes", "payload_digest")


def quality_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, whether it fails either base rule, and whether it passes all rules."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = first_rejection(
        BASE_RULES, {name: F.col(name) for name in metric_names}
    ).isNotNull()
    evaluated = evaluate_documents(read_corpus(spark, data_dir), metric_names)
    return evaluated.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines in the corpus removed."""
    return remove_duplicate_lines(read_corpus(spark, data_dir).select("doc_id", "text"))
