"""Quality counts and verdicts against plain Python on small, odd texts."""

import re

from corpuslab.llm.quality_rules import ALL_RULES, document_quality, drop_rejected
from corpuslab.llm.text_counts import text_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = " ".join(f"word{i} of" for i in range(40))
TEXTS = [
    None, "", " \t\n", "one", "a b c d e a b c d e", "a b c d e f a b c d e", PROSE, "x\ny\nx\n \n \nx",
    "  no-break space \x1c here", "same " * 30, "deux été 漢字 😀 | <a> #1\r\nfin\x0bx", "\n".join([PROSE] * 3),
    " ".join(f"w{i}***" for i in range(30)), " ".join(f"W{i}!!" for i in range(30)), "a a a a a b", "a b a b a b",
]


def brute(text):
    text = text or ""
    w = WORD.findall(text)
    windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    hit = {j for i, x in enumerate(windows) if windows.count(x) > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)


def test_counts_equal_plain_python(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "i int, text string")
    for row in df.select("i", "text", text_counts(df["text"]).alias("c")).select("i", "text", "c.*").collect():
        assert tuple(row)[2:] == brute(row["text"]), row["text"]


def test_query_keeps_prose_and_rejects_noise(spark, scratch):
    rows = [(i, x, "extra") for i, x in enumerate([*TEXTS, PROSE])]
    spark.createDataFrame(rows, "doc_id long, text string, failed_rule string").write.parquet(f"{scratch}/documents.parquet")
    out = {r["doc_id"]: r for r in document_quality(spark, scratch).collect()}
    assert len(out) == len(rows)
    for i, text, _ in rows:
        n, _, _, _, repeated = brute(text)
        assert out[i]["base_failed"] == (n < 10 or 100 * repeated > 20 * n)
        assert not (out[i]["base_failed"] and out[i]["kept"])
    assert {i for i in out if out[i]["kept"]} >= {TEXTS.index(PROSE), len(TEXTS)}
    assert out[12]["failed_rule"] == "symbols" and out[13]["failed_rule"] == "exclamations"


def test_filter_keeps_columns_and_takes_empty_tables(spark):
    schema = "doc_id long, text string, kept int"
    kept = drop_rejected(spark.createDataFrame([(1, PROSE, 5), (1, PROSE, 5), (2, None, 6), (None, "x " * 50, 7)], schema))
    assert [tuple(r) for r in kept.collect()] == [(1, PROSE, 5)] * 2
    assert drop_rejected(spark.createDataFrame([], schema)).count() == 0
    assert len({rule.name for rule in ALL_RULES}) == len(ALL_RULES)
