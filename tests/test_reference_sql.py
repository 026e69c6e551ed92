"""Rules whose result plain SQL states, checked against DuckDB over the same tables."""

import os

import duckdb
import pytest

from ledgerflow.operators import integrity, rules
from ledgerflow.sources.tables import TABLES, read_feed

CASES = {
    "empty_batch": (rules.EMPTY_BATCH_SQL, lambda f: rules.empty_batch(f.deliveries, f.headers)),
    "duplicate_statements": (rules.DUPLICATE_STATEMENTS_SQL, lambda f: rules.duplicate_statements(f.headers)),
    "headers_without_lines": (rules.HEADERS_WITHOUT_LINES_SQL,
                              lambda f: rules.headers_without_lines(f.headers, f.lines)),
    "orphan_lines": (rules.ORPHAN_LINES_SQL, lambda f: rules.orphan_lines(f.headers, f.lines)),
    "statement_key_conflicts": (integrity.STATEMENT_KEY_CONFLICTS_SQL,
                                lambda f: integrity.statement_key_conflicts(f.headers, f.deliveries)),
    "dimension_key_conflicts": (integrity.DIMENSION_KEY_CONFLICTS_SQL,
                                lambda f: integrity.dimension_key_conflicts(f.entities, f.accounts, f.currencies)),
}


def _folder(data_dir, name):
    for path in (os.path.join(data_dir, name), os.path.join(os.path.dirname(data_dir.rstrip("/")), name)):
        if os.path.isdir(path):
            return path
    pytest.skip(f"no {name} tables")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("query", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, name, query):
    folder = _folder(data_dir, name)
    con = duckdb.connect()
    for table in TABLES.values():
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    sql, job = CASES[query]
    expected = sorted(tuple(r) for r in con.execute(sql).fetchall())
    got = sorted(tuple(r) for r in job(read_feed(spark, folder)).collect())
    assert got == expected
