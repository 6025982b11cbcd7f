"""The history of every object across the CSV snapshot files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from vitrine.museum.fields import CSV_FIELDS
from vitrine.museum.snapshot import last_per_id


def object_history(normalized: DataFrame, files: Sequence[str]) -> DataFrame:
    """One row per version of an object: an unbroken run of files that hold it with the same fields.

    ``files`` are the names of the files with valid rows, in order. A version is valid from its first file
    to the file after its last one. ``changed_fields`` names what differs from the version before.
    All windows share one shuffle and one sort by object, and hold as many rows as there are files.
    """
    known = F.array(*[F.lit(name) for name in files]) if files else F.array().cast("array<string>")
    fields = F.struct(*CSV_FIELDS)
    rows = last_per_id(normalized).select(
        "object_id", F.array_position(known, F.col("source_file")).cast("int").alias("file"), fields.alias("fields"))
    by_file = Window.partitionBy("object_id").orderBy("file")
    begins = rows.withColumns({
        "before": F.lag("file").over(by_file), "fields_before": F.lag("fields").over(by_file),
        "last": F.max("file").over(Window.partitionBy("object_id"))}).filter(
        F.col("before").isNull() | (F.col("before") < F.col("file") - 1) | ~F.col("fields").eqNullSafe(F.col("fields_before")))
    versions = begins.withColumns({
        "version_no": F.row_number().over(by_file), "end": F.coalesce(F.lead("before").over(by_file), "last"),
        "old": F.lag("fields").over(by_file)})
    changed = [F.when(~F.col(f"fields.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in sorted(CSV_FIELDS)]
    return versions.select(
        "object_id", "version_no", F.get(known, F.col("file") - 1).alias("valid_from"), F.get(known, F.col("end")).alias("valid_to"),
        (F.col("end") == len(files)).alias("is_current"),
        F.when(F.col("version_no") == 1, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*changed))).alias("changed_fields"),
        "fields.*")
