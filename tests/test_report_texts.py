"""Report files as lines, and their nearest neighbours."""

import re

from corpuslab.plans import report_texts


def test_lines_end_at_lf_crlf_and_cr_only(spark):
    texts = {
        "in/a+b.txt": "one\r\n\r\ntwo\rthree\n",
        "in/a b.txt": "\ufefffirst\n\ufeffsecond",
        "in/marks.txt": "form\x0cfeed\x85and more\n\n",
        "in/empty.txt": "",
        "in/mark_only.txt": "\ufeff",
        "in/null.txt": None,
        "in/line_end.txt": "\n",
        "in/OTHER.TXT": "left out",
        "in/copy.txt.bak": "left out",
    }
    expected = set()
    for path, text in texts.items():
        if path.endswith(".txt"):
            lines = re.split("\r\n|\r|\n", (text or "").removeprefix("\ufeff"))
            expected |= {(path, i, line) for i, line in enumerate(lines[:-1] if lines[-1] == "" else lines)}
    rows = report_texts.text_lines(spark.createDataFrame(list(texts.items()), "file_path string, text string")).collect()
    assert {tuple(r) for r in rows} == expected
    assert len(rows) == len(expected)


def test_copies_are_nearest_and_texts_without_terms_are_left_out(spark):
    words = ["bank", "coal", "ship"]
    rows = [(f"{w}{i:02d}", f"{w} {w.upper()} {w} year{i % 2}") for w in words for i in range(12)]
    rows += [("blank", None), ("digits", "1 2 3")]
    found = report_texts.most_similar(spark.createDataFrame(rows, "file_path string, text string")).collect()
    by_path = {}
    for r in found:
        by_path.setdefault(r["file_path"], []).append(r)
    assert set(by_path) == {p for p, _ in rows} - {"blank", "digits"}
    for path, similar in by_path.items():
        similar.sort(key=lambda r: r["rank"])
        others = [p for p, _ in rows if p[:4] == path[:4] and p != path]
        assert [r["similar_path"] for r in similar] == others[:10]
        assert all(abs(r["cosine"] - 1) < 1e-9 for r in similar)
