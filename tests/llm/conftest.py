import math
import random

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EMBEDDINGS_SCHEMA,
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    make_arrow_table,
    random_text,
)


def write_corpus(output_dir, documents=(), pages=(), embeddings=()):
    tables = {
        "documents": (documents, DOCUMENTS_SCHEMA),
        "pages": (pages, PAGES_SCHEMA),
        "embeddings": (embeddings, EMBEDDINGS_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(make_arrow_table(rows, schema), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write synthetic tables with nulls, empty and very long values, ties, and IDs spanning the int64 range."""
    ids = [2**63 - 1, -(2**63), *range(-3, 300, 7)]
    bodies = [*EDGE_CASE_TEXTS, *(["é" * 500, "x" * 999, "WARC/1.1\r\n\r\n" * 100] * 3)]
    urls = [None, "", "http://example.org/a b\r\nWARC-Type: é"]
    rng = random.Random(5)
    vectors = [
        None,
        [0.5, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
        [0.0, 0.0],
        [],
        [-1e-9, 1.0, 0.3],
        [1000.0],
    ]
    tied_embeddings = [
        (vec_id, [rng.choice([-0.5, 0.0, 0.25]) for _ in range(2)])
        for vec_id in range(-120, 0)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd corpus [1]"),
        documents=list(zip(ids, EDGE_CASE_TEXTS)),
        pages=[
            (page_id, urls[i % 3], body)
            for i, (page_id, body) in enumerate(zip(ids, bodies))
        ],
        embeddings=[
            *((50 * i, vector) for i, vector in enumerate(vectors)),
            *tied_embeddings,
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["ordinary_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def plans(spark):
    """Provide a function that returns the physical plans of all queries executed during the test."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            status_store.executionsList()
        )

    prior_executions = list_executions()
    last_id = (
        prior_executions[len(prior_executions) - 1].executionId()
        if len(prior_executions)
        else -1
    )
    return lambda: "".join(
        run.physicalPlanDescription()
        for run in list_executions()
        if run.executionId() > last_id
    )
