"""Catalog tables over one warehouse, after the catalog of an earlier session is gone."""

from __future__ import annotations

import pytest
from riskloom.sources.tables import append_table, write_table


def forget(spark, name):
    """What a new session with an in-memory catalog starts from: files without a table entry."""
    location = spark.sql(f"describe extended {name}").where("col_name = 'Location'").first()["data_type"]
    spark.sql(f"drop table {name}")
    return location


def test_replaced_and_appended_tables_survive_a_lost_catalog(spark):
    rows = spark.range(5)
    for _ in range(2):
        write_table(rows, "replaced_rows")
        append_table(rows, "appended_rows")
    assert spark.table("replaced_rows").count() == 5
    assert spark.table("appended_rows").count() == 10
    forget(spark, "replaced_rows")
    forget(spark, "appended_rows")
    write_table(rows, "replaced_rows")
    append_table(rows, "appended_rows")
    assert spark.table("replaced_rows").count() == 5
    assert spark.table("appended_rows").count() == 15
