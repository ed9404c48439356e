import os
from pathlib import Path

import pytest

# Python workers import the library's functions by name.
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in (str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH")) if p
)


@pytest.fixture(scope="session")
def docs_of(spark):
    """Makes a documents table from (doc_id, text, source) rows."""

    def make(rows):
        table = spark.createDataFrame(rows, "doc_id long, text string, source string")
        return table.selectExpr("doc_id", "text", "'en' AS lang", "source", "CAST(length(text) AS LONG) AS n_chars")

    return make


@pytest.fixture(scope="session")
def small_documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet").toPandas()
