"""Test that each query matches its reference SQL, run in DuckDB, on a full sample corpus."""

import duckdb
import pytest

from tankledger.llm import queries, queries_sql
from tests.support import assert_same_rows

STATEMENTS = {
    queries.quality_verdicts: queries_sql.TEXT_MEASURES,
    queries.license_notices: queries_sql.EXACT_LICENSE_MENTIONS,
    queries.backoff_scores: queries_sql.BACKOFF_SCORES,
    queries.leaked_secrets: queries_sql.SECRET_COUNTS,
    queries.phrase_collocations: queries_sql.PHRASE_COLLOCATIONS,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_sql(spark, samples, query):
    corpus_dir = samples / "sf0.01"
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{corpus_dir / 'documents.parquet'}'"
    )
    expected = connection.sql(STATEMENTS[query])
    actual = query(spark, str(corpus_dir)).select(expected.columns).collect()
    assert actual
    assert_same_rows(map(tuple, actual), expected.fetchall())
