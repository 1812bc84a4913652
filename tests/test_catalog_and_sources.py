"""Catalog objects, parameterised SQL, file sources and streamed upserts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from paddock.queries import sql_objects


@pytest.fixture(scope="module")
def season(spark, tiny):
    return sql_objects.season_of_race_results(spark, tiny, 2020).cache()


def test_views_visibility(spark, tiny):
    rows = sql_objects.session_views(spark, tiny, 2020)
    dbs = [d.name for d in spark.catalog.listDatabases() if d.name.startswith("paddock_")]
    other = spark.newSession()
    global_views = [t.name for t in other.catalog.listTables("global_temp")]
    assert any(v.startswith("gv_race_results_") for v in global_views)
    session_views = [t.name for t in other.catalog.listTables() if t.isTemporary]
    assert not any(v.startswith("v_race_results_") for v in session_views)
    assert rows.count() == rows.filter(F.col("race_year") == 2020).count()
    assert dbs


def test_parameter_is_bound_not_spliced(spark, tiny):
    base = sql_objects.parameterized_sql(spark, tiny, 2020).count()
    assert sql_objects.parameterized_sql(spark, tiny, None).count() == 0
    try:
        widened = sql_objects.parameterized_sql(spark, tiny, "2020 OR 1=1").count()
    except Exception:
        widened = 0
    assert widened <= base
