"""Feature extraction: vocabulary, count vectors, smoothed IDF and TF-IDF.

Vectors are kept in long form, one row per non-zero ``(document, term_index)``
cell, because that form partitions and joins like any table. MLlib's sparse
``VectorUDT`` column is built only right before a model needs it
(:func:`to_sparse_vectors`).

The vocabulary is bounded by its ``size`` parameter, so it is the one side that
is broadcast to the document-term rows.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOCAB_SIZE = 3000
MIN_DF = 10
MAX_DF = 1350
MIN_TF = 2


def _df_bound(bound: float, n_docs: int | None) -> float:
    """Document-frequency bounds below 1 are fractions of the corpus size."""
    if bound < 1:
        if n_docs is None:
            raise ValueError("a fractional document-frequency bound needs the number of documents")
        return round(bound * n_docs, 6)  # 0.07 * 100 must not exclude a count of 7
    return bound


def fit_vocabulary(
    stats: DataFrame,
    size: int = VOCAB_SIZE,
    min_df: float = MIN_DF,
    max_df: float = MAX_DF,
    n_docs: int | None = None,
) -> DataFrame:
    """``term_index, term, total_tf, document_count``: the vocabulary.

    Terms whose ``document_count`` lies in ``[min_df, max_df]`` (both inclusive)
    are ranked by ``total_tf`` descending, then ``term`` ascending (UTF-8 bytes),
    and the first ``size`` are numbered from 0. Ties never depend on the data
    layout. The ranking is a top-k (a per-partition heap and one merge), not a
    full sort, and the numbering window runs on at most ``size`` rows.
    """
    lo, hi = _df_bound(min_df, n_docs), _df_bound(max_df, n_docs)
    order = [F.desc("total_tf"), F.asc("term")]
    top = (
        stats.where((F.col("document_count") >= lo) & (F.col("document_count") <= hi))
        .orderBy(*order)
        .limit(size)
    )
    return top.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("term_index"),
        "term",
        F.col("total_tf").cast("long").alias("total_tf"),
        F.col("document_count").cast("long").alias("document_count"),
    )


def kept_counts(counts: DataFrame, vocab: DataFrame, min_tf: int = MIN_TF, key: str = "file_name") -> DataFrame:
    """``key, term_index, term, tf``: counts of vocabulary terms with ``tf >= min_tf``.

    ``vocab`` (``term_index, term``) is broadcast: its size is capped by the
    vocabulary ``size`` parameter, never by the data.
    """
    return (
        counts.where(F.col("tf") >= min_tf)
        .join(F.broadcast(vocab.select("term_index", "term")), "term")
        .select(key, "term_index", "term", F.col("tf").cast("long").alias("tf"))
    )


def smoothed_idf(kept: DataFrame, vocab: DataFrame, n_docs: int) -> DataFrame:
    """``term_index, term, document_count, idf`` for every vocabulary term.

    ``document_count`` counts documents with a kept count (after ``min_tf``), 0
    allowed; ``idf = ln((N + 1) / (document_count + 1))`` with ``N`` all
    documents, empty vectors included.
    """
    df = kept.groupBy("term_index").agg(F.count(F.lit(1)).alias("document_count"))
    n = float(n_docs)
    return (
        vocab.select("term_index", "term")
        .join(F.broadcast(df), "term_index", "left")
        .select(
            "term_index",
            "term",
            F.coalesce("document_count", F.lit(0)).cast("long").alias("document_count"),
        )
        .withColumn("idf", F.log(F.lit(n + 1.0) / (F.col("document_count") + F.lit(1.0))))
    )


def tfidf(kept: DataFrame, idf: DataFrame) -> DataFrame:
    """Adds ``tfidf = tf * idf`` to kept counts; the IDF table is vocabulary-sized."""
    return kept.join(F.broadcast(idf.select("term_index", "idf")), "term_index").withColumn(
        "tfidf", F.col("tf") * F.col("idf")
    ).drop("idf")


_VECTOR_SCHEMA = T.StructType([T.StructField("v", VectorUDT())])


def to_sparse_vectors(
    cells: DataFrame,
    doc_ids: DataFrame,
    size: int,
    id_col: str = "id",
    index_col: str = "term_index",
    value_col: str = "tf",
    out_col: str = "features",
) -> DataFrame:
    """``id, <out_col>``: one sparse MLlib vector per document, empty ones included.

    ``cells`` holds the non-zero ``(id, term_index, value)`` entries; ``doc_ids``
    lists every document, so documents without cells get an empty vector. Each
    group holds at most ``size`` entries (one per vocabulary term), whatever the
    document's length.
    """
    return to_sparse_vector_columns(cells, doc_ids, size, {out_col: value_col}, id_col, index_col)


def _field_getter(name: str):
    return lambda e: e[name]


def to_sparse_vector_columns(
    cells: DataFrame,
    doc_ids: DataFrame,
    size: int,
    columns: dict[str, str],
    id_col: str = "id",
    index_col: str = "term_index",
) -> DataFrame:
    """``id`` plus one sparse vector column per ``{out_col: value_col}`` entry, in one pass.

    All vectors share the cells' indices, so one sorted collection per document
    serves every column. The struct is turned into a ``VectorUDT`` value inside
    the JVM by reading it as JSON against the vector type's own layout; no
    Python runs per document.
    """
    fields = [F.col(index_col).cast("int").alias("i")] + [
        F.col(v).cast("double").alias(f"x{n}") for n, v in enumerate(columns.values())
    ]
    grouped = cells.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("_cells"))
    entry_type = "array<struct<i:int," + ",".join(f"x{n}:double" for n in range(len(columns))) + ">>"
    entries = F.coalesce(F.col("_cells"), F.array().cast(entry_type))
    vector_cols = []
    for n, out_col in enumerate(columns):
        as_struct = F.struct(
            F.struct(
                F.lit(0).cast("byte").alias("type"),
                F.lit(int(size)).alias("size"),
                F.transform(entries, lambda e: e["i"]).alias("indices"),
                F.transform(entries, _field_getter(f"x{n}")).alias("values"),
            ).alias("v")
        )
        vector_cols.append(F.from_json(F.to_json(as_struct), _VECTOR_SCHEMA)["v"].alias(out_col))
    return doc_ids.select(id_col).join(grouped, id_col, "left").select(id_col, *vector_cols)
