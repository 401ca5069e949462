"""Check that every Spark query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import importlib
import pkgutil

import duckdb
import pytest

from tests.comparing import assert_rows
from topicloom.plans import sql
from topicloom.sources.tables import SCHEMAS


def iter_sql_queries():
    for module in pkgutil.iter_modules(sql.__path__):
        if module.name != "fragments":
            query_module = importlib.import_module(f"topicloom.plans.{module.name}")
            for name, statement in vars(
                importlib.import_module(f"{sql.__name__}.{module.name}")
            ).items():
                query = getattr(query_module, name.lower(), None)
                if (
                    name[0].isupper()
                    and getattr(query, "__module__", None) == query_module.__name__
                ):
                    yield pytest.param(query, statement, id=query.__name__)


def run_sql(statement: str, folder: str):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


@pytest.mark.parametrize(("query", "statement"), list(iter_sql_queries()))
def test_spark_results_match_duckdb(spark, small, query, statement):
    expected = run_sql(statement, small.folder)
    result_df = query(spark, small.folder)
    assert result_df.columns == expected.column_names
    assert_rows(result_df, [tuple(row.values()) for row in expected.to_pylist()])
