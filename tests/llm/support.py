"""Test data builders and reference implementations. All texts, pages and vectors here are synthetic."""

import functools
import random
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from chromatally.llm.tokenising import resolve_vocabulary_path

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)

# Column names the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "ids node bucket component count content line lines place words item score kept matches offset length piece "
    "start group row shard rank class_id payload refers_to vector a.b x`y"
).split()


def random_text(seed, num_words=60):
    """Generate text from random synthetic words, so different seeds have almost no overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "a",
    "\n\nIt's  2024,\r\nisn't it?!  \n",
    "ΣΊΣΥΦΟΣ İstanbul Straße J̌ é ́x",
    "no break line　wide\x1cfile\x85next \x00 nul",
    "日本語のテキスト 😀👩‍👩‍👧 \U0010ffff",
    "before <|endoftext|> after<|startoftext|>",
    "x" * 3000,
    "same line\n" * 40,
    random_text(1),
    random_text(1),
    random_text(2, 30_000),
]


def make_documents(spark, texts, clashing=False):
    """Build a DataFrame from ``texts``, assigning IDs from 0 unless given ``(doc_id, text)`` tuples."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA, clashing)


def table(spark, rows, schema, clashing=False):
    df = spark.createDataFrame(make_arrow_table(rows, schema)).repartition(3)
    extra_columns = [
        f"'extra' AS `{name.replace('`', '``')}`"
        for name in CONFLICTING_COLUMNS
        if clashing
    ]
    return df.selectExpr("*", *extra_columns)


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def load(data_dir, name="documents"):
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def load_texts(data_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in load(data_dir).sort_by("doc_id").to_pylist()
    }


def run_sql(sql, data_dir, **extra_tables):
    tables = {
        name: load(data_dir, name) for name in ("documents", "pages", "embeddings")
    } | extra_tables
    with duckdb.connect() as connection:
        for name, arrow_table in tables.items():
            connection.register(name, arrow_table)
        return pa.table(connection.sql(sql))


@functools.cache
def library_tokenizer(name):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@functools.cache
def library_ids(text, name="word_bpe_49k.json"):
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


def reference_connected_components(nodes, edges, predicate=lambda *edge: True):
    """Map each node to the smallest node in its component, using only ``edges`` that satisfy ``predicate``."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root and predicate(*edge):
            parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}
