"""Fixtures for the corpus operators."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import connect_duckdb
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text


@pytest.fixture(scope="session")
def corpus_dir(samples, tmp_path_factory) -> str:
    """Copy of the sf0.01 corpus plus edge-case and very long documents with null language and source."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "labels", "pages"):
        table = pq.read_table(samples / "sf0.01" / f"{name}.parquet")
        if name == "documents":
            texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, random_text(1, 70_000)]
            extra_rows = [
                {"doc_id": doc_id, "text": text}
                for doc_id, text in enumerate(texts, 2**40)
            ]
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(extra_rows, table.schema)]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def sample_rows(corpus_dir) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def corpus_database(corpus_dir):
    """DuckDB connection with views over the tables in ``corpus_dir``."""
    return connect_duckdb(corpus_dir)
