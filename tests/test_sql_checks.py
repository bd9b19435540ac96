"""Each job against its DuckDB statement over the same tables."""

import pytest

from corpuslab.plans import corpus, search
from corpuslab.plans.sql_checks import load_sql
from sqlcompare import compare, tables_dir

# Data with nulls, repeated rows and repeated keys, and the regular mid-size set.
SCALES = ["odd", "sf0.01"]


def test_cleaning_matches_sql_on_smallest_set(spark):
    folder = tables_dir("sf0.001")
    ok, message = compare(corpus.clean_reports(spark, folder), load_sql("clean_reports"), folder)
    assert ok, message
