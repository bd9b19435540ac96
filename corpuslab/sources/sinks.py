"""Writers for stage outputs and saved models."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing earlier output there, and read it back.

    Reading the stored copy back cuts the lineage: later stages start from the
    files, so a lost executor never forces the whole upstream plan to rerun.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def save_vocabulary_model(
    terms: list[str],
    path: str,
    input_col: str = "all_words",
    output_col: str = "features",
    min_tf: float = 2.0,
    **fit_params: float,
) -> CountVectorizerModel:
    """Save a vocabulary (terms in index order) as a reloadable ``CountVectorizerModel``.

    ``fit_params`` (``vocabSize``, ``minDF``, ``maxDF``) are stored with it, so that a
    reloaded model tells how its vocabulary was chosen.
    """
    if not terms:
        raise ValueError("the vocabulary is empty; no term passed the document-frequency band")
    model = CountVectorizerModel.from_vocabulary(terms, inputCol=input_col, outputCol=output_col, minTF=min_tf)
    model._set(**fit_params)
    model.write().overwrite().save(path)
    return model


def load_vocabulary_model(path: str) -> CountVectorizerModel:
    return CountVectorizerModel.load(path)


def vocabulary_frame(spark: SparkSession, model: CountVectorizerModel) -> DataFrame:
    """``term_index, term`` rows of a fitted or loaded vocabulary model."""
    rows = [(i, t) for i, t in enumerate(model.vocabulary)]
    return spark.createDataFrame(rows, "term_index int, term string")
