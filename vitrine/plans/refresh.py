"""Taking the newest deliveries of both sources through all layers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.changes import table_changes
from vitrine.plans.enrichment import met_assemble_objects
from vitrine.plans.loads import aic_agents_load, aic_artworks_load
from vitrine.plans.models import build_gold
from vitrine.plans.params import AS_OF
from vitrine.session import materialize, scratch_path


def refresh_bronze(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The next Bronze tables, written, once they have taken in the newest deliveries."""
    return {"met_objects_raw": materialize(met_assemble_objects(spark, base), "met_objects_raw"),
            "aic_artworks_raw": aic_artworks_load(spark, base), "aic_agents_raw": aic_agents_load(spark, base)}


def catalog_refresh_delta(spark: SparkSession, base: str, now: datetime = AS_OF, location: str | None = None) -> DataFrame:
    """Catalog entries that the newest deliveries add, remove or change.

    The refreshed Gold tables are published at ``location`` if no gate blocks.
    """
    before = build_gold(spark, base, now, stop_on_error=False, run_suite=False)
    after = build_gold(spark, base, now, location or scratch_path(spark, "gold"), stop_on_error=False, raw=refresh_bronze(spark, base))
    changes = table_changes(before.tables["openaccess_catalog"], after.tables["openaccess_catalog"], "artwork_id", ignore=["_loaded_at"])
    return changes.select("artwork_id", "source_system", "source_object_id", "title", "change", "changed_columns")
