"""Dense ids, global ranks and documents do not depend on the data layout."""

from pyspark.sql import functions as F

from corpuslab.operators.documents import assemble_documents, assign_dense_ids, line_tokens
from corpuslab.operators.ranking import global_row_number, rank_within_groups


def test_dense_ids_follow_byte_order_on_any_layout(spark):
    # Keys made up for the test: accents, upper case, digits and a repeated key.
    keys = ["b.txt", "a.txt", "A.txt", "é.txt", "z 1.txt", "a.txt", "10.txt", "9.txt"]
    expected = {k: i for i, k in enumerate(sorted(set(keys), key=lambda s: s.encode("utf-8")))}
    for parts in (1, 4):
        df = spark.createDataFrame([(k,) for k in keys], "file_name string").repartition(parts)
        got = {r["file_name"]: r["id"] for r in assign_dense_ids(df, "file_name", num_partitions=3).collect()}
        assert got == expected


def test_global_row_number_without_gaps(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k"), F.lit("x").alias("payload"))
    ranked = global_row_number(df, [F.desc("k")], out_col="r", num_partitions=5).collect()
    assert sorted(r["r"] for r in ranked) == list(range(1000))
    assert all(r["r"] == 999 - r["k"] for r in ranked)


def test_rank_within_groups_of_a_hot_group(spark):
    rows = [("hot", i, float(i % 50)) for i in range(600)] + [("cold", i, float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, id long, v double")
    ranked = rank_within_groups(df, ["g"], ["v", "id"], out_col="rank").collect()
    hot = sorted((r["v"], r["id"], r["rank"]) for r in ranked if r["g"] == "hot")
    assert [x[2] for x in hot] == list(range(600))
    assert sorted(r["rank"] for r in ranked if r["g"] == "cold") == list(range(5))


def test_document_assembly_is_layout_independent(spark):
    # Lines made up for the test, with a repeated row, a null line and a file of no tokens.
    lines = [
        ("/x/a.txt", 2, "gamma delta"),
        ("/x/a.txt", 0, "Alpha beta"),
        ("/x/a.txt", 0, "Alpha beta"),
        ("/y/a.txt", 1, "zeta"),
        ("/x/a.txt", 9000, "late line"),
        ("/x/b.txt", 0, None),
        ("/x/b.txt", 1, "12 34"),
    ]
    results = []
    for parts in (1, 3):
        df = spark.createDataFrame(lines, "file_path string, line_no long, line string").repartition(parts)
        docs = assemble_documents(line_tokens(df, dedupe=False), chunk_lines=4)
        results.append({r["file_name"]: r["all_words"] for r in docs.collect()})
    assert results[0] == results[1]
    assert results[0]["a.txt"] == ["alpha", "beta", "gamma", "delta", "late", "line", "zeta"]
    assert results[0]["b.txt"] == []


def test_whole_texts_join_chunks_in_line_order(spark):
    from corpuslab.operators.documents import whole_texts

    # Lines made up for the test: out of order, repeated, a null and a trailing CR.
    rows = [("/a/x.txt", i, f"line {i}") for i in range(10)]
    rows += [("/a/x.txt", 3, "line 3"), ("/a/x.txt", 12, None), ("/b/x.txt", 0, "other\r")]
    df = spark.createDataFrame(rows[::-1], "file_path string, line_no long, line string").repartition(3)
    got = {r["file_path"]: (r["text"], r["n_lines"]) for r in whole_texts(df, chunk_lines=3).collect()}
    assert got["/a/x.txt"] == ("\n".join([f"line {i}" for i in range(10)] + [""]), 11)
    assert got["/b/x.txt"] == ("other\r", 1)


def test_base_names_shared_by_paths(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from corpuslab.plans.corpus import report_basenames

    # A made-up landing table where two folders hold a file of the same name.
    table = pa.table(
        {
            "file_path": ["/r/2020/notice.txt", "/r/2021/notice.txt", "/r/2021/notice.txt", "/r/a b.TXT", "plain.txt"],
            "line_no": pa.array([0, 0, 1, 0, 0], pa.int64()),
            "line": ["a", "b", "c", "d", None],
        }
    )
    pq.write_table(table, f"{scratch}/report_lines.parquet")
    got = {r["file_path"]: (r["file_name"], r["paths_sharing_name"]) for r in report_basenames(spark, scratch).collect()}
    assert got == {
        "/r/2020/notice.txt": ("notice.txt", 2),
        "/r/2021/notice.txt": ("notice.txt", 2),
        "/r/a b.TXT": ("a b.TXT", 1),
        "plain.txt": ("plain.txt", 1),
    }
