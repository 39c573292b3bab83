"""Small tables for the tests; all texts, names, keys and numbers are made up."""

from __future__ import annotations


def documents(spark, texts, first_id=0):
    """A documents table with the given texts (ids from ``first_id``) and an extra column that results use too."""
    rows = [(first_id + i, t, "en", "src0", len(t or ""), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, findings string"
    )


def save(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
