import duckdb
import pytest


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture
def documents(tables):
    """The rows of the documents table as (doc_id, text, source)."""
    return duckdb.sql(f"SELECT doc_id, text, source FROM '{tables}/documents.parquet'").fetchall()
