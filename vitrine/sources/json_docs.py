"""One JSON record per document (a dump member or a file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def parse_json_documents(docs: DataFrame, id_field: str = "id", path_col: str = "member_path",
                         body_col: str = "body", limit: int | None = None) -> DataFrame:
    """Documents whose body is a JSON object with a non-null integer ``id_field``.

    Invalid JSON (truncated files, a README) and records without an integer id are
    skipped. ``limit`` keeps only the first members in path byte order, before any
    skipping. Output: ``id``, the member path and ``doc``, the compact JSON.
    """
    if limit is not None:
        docs = docs.orderBy(path_col).limit(limit)
    v = F.try_parse_json(F.col(body_col))
    parsed = docs.select(F.col(path_col).alias("member_path"), v.alias("__doc"))
    integer_id = F.expr(f"schema_of_variant(try_variant_get(__doc, '$.{id_field}'))") == "BIGINT"
    return (parsed.filter(F.col("__doc").isNotNull() & F.coalesce(integer_id, F.lit(False)))
            .select(F.try_variant_get(F.col("__doc"), f"$.{id_field}", "bigint").alias("id"), "member_path",
                    F.to_json(F.col("__doc")).alias("doc")))


def read_json_files(spark, path: str, id_field: str = "id", limit: int | None = None) -> DataFrame:
    """One record per JSON file under ``path`` (a folder or glob), read whole."""
    files = (spark.read.option("wholetext", "true").text(path)
             .select(F.col("_metadata.file_path").alias("member_path"), F.col("value").alias("body")))
    return parse_json_documents(files, id_field, limit=limit)
