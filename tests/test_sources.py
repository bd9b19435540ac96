"""Folder readers: lines and whole files, with awkward file names and contents."""

import os

from corpuslab.plans.folder import clean_folder, doc_frequency_of_folder, folder_term_stats
from corpuslab.sources.tables import read_table
from corpuslab.sources.textfiles import scan_text_lines, scan_whole_files


def _write_folder(root):
    # File contents made up for the test: CRLF endings, an empty file, a name with a
    # space and bytes that are not valid UTF-8.
    os.makedirs(os.path.join(root, "docs"))
    files = {
        "a.txt": b"Profit rose\nyear-end\n",
        "with space.txt": b"Net profit\r\nCaf\xc3\xa9 sales\r\n",
        "empty.txt": b"",
        "bad.txt": b"ok \xff\xfe broken\n",
    }
    for name, data in files.items():
        with open(os.path.join(root, "docs", name), "wb") as f:
            f.write(data)
    return os.path.join(root, "docs")


def test_scan_text_lines_tags_lines_with_files(spark, scratch):
    folder = _write_folder(scratch)
    rows = scan_text_lines(spark, folder).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append(((r["block_start"], r["line_no"]), r["line"]))
    assert [l for _, l in sorted(by_file["a.txt"])] == ["Profit rose", "year-end"]
    assert "with space.txt" in by_file
    assert any(r["file_path"].endswith("/docs/with space.txt") for r in rows)
    assert "empty.txt" not in by_file
    assert all("�" in l or "broken" not in l for _, l in by_file["bad.txt"])


def test_scan_whole_files_one_record_each(spark, scratch):
    folder = _write_folder(scratch)
    got = {r["file_name"]: r["text"] for r in scan_whole_files(spark, folder).collect()}
    assert got["a.txt"] == "Profit rose\nyear-end\n"
    assert got["with space.txt"] == "Net profit\r\nCafé sales\r\n"


def test_document_frequency_of_a_folder(spark, scratch):
    folder = _write_folder(scratch)
    df = {r["term"]: r["document_count"] for r in doc_frequency_of_folder(spark, folder, os.path.join(scratch, "df_out")).collect()}
    assert df["profit"] == 2
    assert df["caf"] == 1 and df["year"] == 1 and df["end"] == 1


def test_tables_read_with_declared_schema(spark, data_dir):
    lines = read_table(spark, os.path.join(data_dir, "sf0.001"), "report_lines")
    assert [f.dataType.simpleString() for f in lines.schema.fields] == ["string", "bigint", "string"]


def test_clean_folder_keeps_line_order(spark, scratch):
    folder = os.path.join(scratch, "big")
    os.makedirs(folder)
    # A made-up report long enough to span several file splits.
    words = [f"word{chr(97 + i % 26)}{chr(97 + (i // 26) % 26)}" for i in range(40000)]
    with open(os.path.join(folder, "long.txt"), "w") as f:
        for i in range(0, len(words), 8):
            f.write(" ".join(words[i:i + 8]).replace("0", "") + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 1
        cleaned = clean_folder(spark, folder, os.path.join(scratch, "cleaned")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(cleaned) == 1
    assert cleaned[0]["all_words"] == [w.replace("0", "") for w in words]


def test_folder_term_stats(spark, scratch):
    folder = _write_folder(scratch)
    got = {r["term"]: (r["total_tf"], r["document_count"]) for r in folder_term_stats(spark, folder).collect()}
    assert got["profit"] == (2, 2)
    assert got["yearend"] == (1, 1)


def test_topic_words_from_a_folder(spark, scratch):
    from corpuslab.plans.folder import topic_words_of_folder

    folder = os.path.join(scratch, "reports")
    os.makedirs(folder)
    first = ["bank", "loan", "credit", "deposit", "interest"]
    second = ["coal", "mine", "steel", "ore", "furnace"]
    # Made-up reports over two disjoint word sets, one file per document.
    for doc in range(40):
        words = first if doc % 2 == 0 else second
        with open(os.path.join(folder, f"report {doc:02d}.txt"), "w") as f:
            for j, w in enumerate(words):
                f.write(" ".join([w.capitalize()] * (2 + (doc + j) % 3)) + ".\n")
    rows = topic_words_of_folder(spark, folder, k=2, max_iter=20, n_terms=5, stop_words=None).collect()
    assert sorted({r["topic"] for r in rows}) == [0, 1]
    assert {r["term"] for r in rows} <= set(first + second)
    for t in (0, 1):
        weights = [r["weight"] for r in sorted(rows, key=lambda r: r["rank"]) if r["topic"] == t]
        assert len(weights) == 5 and weights == sorted(weights, reverse=True)
