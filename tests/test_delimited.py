"""Readers of the delimited outputs of older jobs, including malformed lines."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from corpuslab.operators import stats
from corpuslab.sources import delimited


# All delimited lines below are made up for the test, malformed ones on purpose.
def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_term_count_parse_marks_each_line(spark):
    lines = _lines(spark, ["a.txt:bank\t2", "a:b:c\t2", "a.txt:bank", "a.txt:bank\tx", "", "a.txt:Profit\t0\t", "d:w\t+3", "d:w\t 3", "d:w\t99999999999"])
    got = {r["line"]: (r["valid"], r["doc"], r["term"], r["tf"]) for r in delimited.parse_term_count_lines(lines).collect()}
    assert got["a.txt:bank\t2"] == (True, "a.txt", "bank", 2)
    assert got["a:b:c\t2"][0] is False
    assert got["a.txt:bank"][0] is False
    assert got["a.txt:bank\tx"][0] is False
    assert got[""][0] is False
    assert got["a.txt:Profit\t0\t"] == (True, "a.txt", "Profit", 0)
    assert got["d:w\t+3"] == (True, "d", "w", 3)
    assert got["d:w\t 3"][0] is False
    assert got["d:w\t99999999999"][0] is False


def test_strict_reader_fails_on_a_malformed_line(spark):
    good = _lines(spark, ["a.txt:bank\t2", "a.txt:loan\t3"])
    assert delimited.read_term_counts_strict(good).count() == 2
    bad = _lines(spark, ["a.txt:bank\t2", "a:b:c\t2"])
    with pytest.raises((PySparkException, Py4JJavaError)):
        delimited.read_term_counts_strict(bad).collect()
    with pytest.raises((PySparkException, Py4JJavaError)):
        delimited.read_term_counts_strict(bad).count()


def test_repeated_lines_sum_in_bags(spark):
    valid = delimited.valid_term_counts(_lines(spark, ["a.txt:bank\t2", "a.txt:bank\t3", "a.txt:Bank\t1", "b:zero\t0"]))
    bags = {r["doc"]: (dict(r["bag"]), r["n_terms"]) for r in stats.doc_term_bags(valid).collect()}
    assert bags["a.txt"] == ({"bank": 5, "Bank": 1}, 2)
    assert bags["b"] == ({"zero": 0}, 1)


def test_doc_freq_reader_skips_shapes_and_fails_on_numbers(spark):
    ok = _lines(spark, ["bank\t2", "bank\t2\t", "bank", "bank\t2\t3", "", "loan\t0"])
    assert sorted(tuple(r) for r in delimited.read_doc_freq_lines(ok).collect()) == [("bank", 2), ("bank", 2), ("loan", 0)]
    with pytest.raises((PySparkException, Py4JJavaError)):
        delimited.read_doc_freq_lines(_lines(spark, ["bank\t2", "bank\tx"])).collect()


def test_plain_idf_drops_zero_and_keeps_sign(spark):
    df = spark.createDataFrame([("a", 1), ("b", 4), ("c", 0), ("d", 8), ("e", -1)], "term string, document_count bigint")
    got = {r["term"]: r["idf"] for r in stats.plain_idf(df, 4).collect()}
    assert set(got) == {"a", "b", "d", "e"}
    assert got["a"] == pytest.approx(1.3862943611198906)
    assert got["b"] == 0.0
    assert got["d"] == pytest.approx(-0.6931471805599453)
    assert got["e"] != got["e"]


def test_tsv_round_trip_refuses_existing_folder(spark, scratch):
    df = spark.createDataFrame([("bank", 2), ("loan", 7)], "term string, document_count bigint")
    out = f"{scratch}/df"
    delimited.write_tsv(df, "term", "document_count", out)
    back = delimited.read_tsv_pairs(spark, out, "term", "document_count", "bigint")
    assert sorted(tuple(r) for r in back.collect()) == [("bank", 2), ("loan", 7)]
    with pytest.raises(Exception):
        delimited.write_tsv(df, "term", "document_count", out)


def test_tsv_keys_may_hold_line_ends_tabs_and_backslashes(spark, scratch):
    keys = ["a\rb", "a\nb", "a\tb", "a\\nb", "\\", "\\\\r", "\\\n", "plain", "\r\n\\"]
    delimited.write_tsv(spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "term string, n long"), "term", "n", f"{scratch}/odd")
    back = delimited.read_tsv_pairs(spark, f"{scratch}/odd", "term", "n", "bigint")
    assert {tuple(r) for r in back.collect()} == {(k, i) for i, k in enumerate(keys)}
