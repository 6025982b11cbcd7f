"""Jobs for the Silver views and the Gold build.

``build_gold`` is the model build: Silver views, then each Gold table in
dependency order, each written to a new folder and checked against its contract
on the written data, then the declared check suite. Error-level failures stop the
build when ``stop_on_error`` is set.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from vitrine.museum import gold, silver
from vitrine.museum.checks import CHECKED_TABLES, declared_suite, with_silver_models
from vitrine.operators.quality import ContractError, contract_checks, contract_violations, run_checks, schema_mismatches
from vitrine.plans.params import AS_OF
from vitrine.session import scratch_path
from vitrine.sources.releases import Release
from vitrine.sources.tables import read_table


BRONZE_TABLES = ("met_objects_raw", "aic_artworks_raw", "aic_agents_raw")


class BuildStopped(RuntimeError):
    """An error-level check or a Gold contract failed; nothing further was built."""


def met_artworks(spark: SparkSession, base: str) -> DataFrame:
    """Silver artworks of the CSV source, one row per enriched-object Bronze row."""
    return silver.met_artworks(read_table(spark, base, "met_objects_raw"))


def met_artists(spark: SparkSession, base: str) -> DataFrame:
    """Silver artists of the CSV source: latest credit per name and ULAN URL."""
    return silver.met_artists(read_table(spark, base, "met_objects_raw"))


def met_artist_credits(spark: SparkSession, base: str) -> DataFrame:
    """One row per artist credited on the latest Bronze row of each object."""
    return silver.met_artist_credits(read_table(spark, base, "met_objects_raw"))


def met_images(spark: SparkSession, base: str) -> DataFrame:
    """Silver images of the CSV source, one set per Bronze row."""
    return silver.met_images(read_table(spark, base, "met_objects_raw"))


def met_enrichment_status(spark: SparkSession, base: str) -> DataFrame:
    """Silver view of the enrichment control table."""
    return silver.met_enrichment_status(read_table(spark, base, "met_control"))


def aic_artworks(spark: SparkSession, base: str) -> DataFrame:
    """Silver artworks of the JSON source: live rows, typed."""
    return silver.aic_artworks(read_table(spark, base, "aic_artworks_raw"))


def aic_artists(spark: SparkSession, base: str) -> DataFrame:
    """Silver agents of the JSON source with their ULAN URL."""
    return silver.aic_artists(read_table(spark, base, "aic_agents_raw"))


def aic_images(spark: SparkSession, base: str) -> DataFrame:
    """Silver images of the JSON source."""
    return silver.aic_images(read_table(spark, base, "aic_artworks_raw"))


@dataclass
class GoldBuild:
    """Tables of one model build, read back from where they were written."""

    tables: dict = field(default_factory=dict)
    violations: DataFrame | None = None
    checks: DataFrame | None = None
    location: str = ""


def gold_frames(spark: SparkSession, base: str, now: datetime = AS_OF) -> dict:
    """The Gold tables as plans, without writing (for reports that only count)."""
    met_raw = read_table(spark, base, "met_objects_raw")
    aic_raw = read_table(spark, base, "aic_artworks_raw")
    agents = silver.aic_artists(read_table(spark, base, "aic_agents_raw"))
    artists = gold.dim_artists(silver.met_artists(met_raw), agents, now)
    artworks = gold.dim_artworks(met_raw, silver.aic_artworks(aic_raw), agents, artists, now)
    fct = gold.fct_artwork_images(gold.image_rows(met_raw, aic_raw), artworks, now)
    catalog = gold.openaccess_catalog(artworks, artists, fct, now)
    return {"dim_artists": artists, "dim_artworks": artworks, "fct_artwork_images": fct,
            "openaccess_catalog": catalog}


PARTITIONED_BY = {"fct_artwork_images": "source_system"}


def _write_and_check(df: DataFrame, name: str, release: Release):
    schema, required, unique = gold.GOLD_CONTRACTS[name]
    problems = schema_mismatches(df, schema)
    if problems:
        raise ContractError(f"{name}: schema differs from its contract: {problems}")
    written = release.write(df.select(*schema.names), name, PARTITIONED_BY.get(name))
    return written, contract_violations(written, name, required, unique)


def gold_table(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Writes one Gold table and returns the written rows.

    A schema that differs from the table's contract raises. With ``location`` the table is
    also published there, unless a row breaks the contract; then readers keep the one before.
    """
    release = Release(df.sparkSession, location or scratch_path(df.sparkSession, "gold"))
    staged, violations = _write_and_check(df, name, release)
    if location and violations.isEmpty():
        release.finish()
    return staged


def bronze_as_of(tables: dict, now: datetime) -> dict:
    """Bronze as it stood at ``now``: later rows are left out, later deletions undone."""
    before = {name: df.filter(F.col("_extracted_at") < F.lit(now)) for name, df in tables.items()}
    works = before["aic_artworks_raw"]
    undone = F.col("_is_deleted") & (F.col("_deleted_at") >= F.lit(now))
    before["aic_artworks_raw"] = works.withColumn("_is_deleted", F.when(undone, False).otherwise(F.col("_is_deleted")))
    return before


def build_gold(spark: SparkSession, base: str, now: datetime = AS_OF, location: str | None = None,
               stop_on_error: bool = True, run_suite: bool = True, raw: dict | None = None,
               release: Release | None = None, gated: bool = True) -> GoldBuild:
    """Builds the Gold tables in dependency order, and publishes them together.

    Each table is written to a new folder, read back, and its contract (schema,
    required columns, unique key) is checked on the written data; the catalog is
    built from the read-back tables so no upstream plan runs twice. With
    ``stop_on_error`` a contract violation or an error-level check failure raises
    ``BuildStopped``; otherwise the report is kept on the result. Only a build that passes
    every gate is published at ``location``, where it takes the place of the build before;
    without one nothing is published. Without ``gated`` only failures of the build itself keep it back. ``raw`` holds Bronze tables to use instead of those in ``base``.
    """
    release = release or Release(spark, location or scratch_path(spark, "gold"))
    staging = release.folder
    raw = {name: read_table(spark, base, name) for name in BRONZE_TABLES} | (raw or {})
    met_raw, aic_raw = raw["met_objects_raw"], raw["aic_artworks_raw"]
    agents = silver.aic_artists(raw["aic_agents_raw"])
    build = GoldBuild(location=staging)
    reports = []

    def stage(df, name):
        written, bad = _write_and_check(df, name, release)
        bad = bad.cache()
        if stop_on_error and bad.limit(1).count() > 0:
            detail = ", ".join(f"{r['constraint']}={r['violations']}" for r in bad.collect())
            raise BuildStopped(f"{name} breaks its contract: {detail}")
        reports.append(bad)
        build.tables[name] = written
        return written

    artists = stage(gold.dim_artists(silver.met_artists(met_raw), agents, now), "dim_artists")
    artworks = stage(gold.dim_artworks(met_raw, silver.aic_artworks(aic_raw), agents, artists, now),
                     "dim_artworks")
    fct = stage(gold.fct_artwork_images(gold.image_rows(met_raw, aic_raw), artworks, now),
                "fct_artwork_images")
    stage(gold.openaccess_catalog(artworks, artists, fct, now), "openaccess_catalog")
    build.violations = reports[0]
    for r in reports[1:]:
        build.violations = build.violations.unionByName(r)
    if run_suite:
        tables = {
            "met_objects_raw": met_raw, "aic_artworks_raw": aic_raw,
            "aic_agents_raw": raw["aic_agents_raw"],
            "met_control": read_table(spark, base, "met_control"),
            **build.tables,
        }
        tables, persisted = with_silver_models(tables)
        report = run_checks(tables, declared_suite(), failures_path=f"{staging}/_check_failures")
        report.write.parquet(f"{staging}/_check_report")
        for df in persisted:
            df.unpersist()
        build.checks = spark.read.parquet(f"{staging}/_check_report")
        if stop_on_error:
            blocking = build.checks.filter(F.col("blocking")).collect()
            if blocking:
                raise BuildStopped("error-level checks failed: "
                                   + ", ".join(f"{r['check_name']}={r['failures']}" for r in blocking))
    if location and (not gated or build.violations.isEmpty() and (build.checks is None or build.checks.filter("blocking").isEmpty())):
        release.finish()
    return build


def dim_artists(spark: SparkSession, base: str, now: datetime = AS_OF, location: str | None = None) -> DataFrame:
    """Conformed artist dimension over both sources."""
    return gold_table(gold_frames(spark, base, now)["dim_artists"], "dim_artists", location)


def dim_artworks(spark: SparkSession, base: str, now: datetime = AS_OF, location: str | None = None) -> DataFrame:
    """Conformed artwork dimension linked to its primary artist."""
    return gold_table(gold_frames(spark, base, now)["dim_artworks"], "dim_artworks", location)


def fct_artwork_images(spark: SparkSession, base: str, now: datetime = AS_OF, location: str | None = None) -> DataFrame:
    """Image fact over both sources, full rebuild."""
    return gold_table(gold_frames(spark, base, now)["fct_artwork_images"], "fct_artwork_images", location)


def openaccess_catalog(spark: SparkSession, base: str, now: datetime = AS_OF,
                       stop_on_error: bool = False, location: str | None = None) -> DataFrame:
    """The flagship catalog: public-domain works that have a primary image, with
    their artist and how many more images each has.

    Runs the whole model build (Silver, Gold tables written in dependency order,
    contracts checked on the written data, declared checks stored with their
    failing rows) and returns the written catalog. The gate outcome is kept under
    the build folder; with ``stop_on_error`` an error-level failure stops the build.
    """
    build = build_gold(spark, base, now, location=location, stop_on_error=stop_on_error)
    return build.tables["openaccess_catalog"]


def gold_build_report(spark: SparkSession, base: str, now: datetime = AS_OF, location: str | None = None) -> DataFrame:
    """Builds Gold and reports every gate; publishes all Gold tables at ``location`` only if none blocks.

    Gates are the constraints of the Gold tables and the declared checks. The report is kept as
    ``build_report`` at ``<location>_reports``, also for a blocked build, with the failing rows of failed gates in its folder.
    """
    location = location or scratch_path(spark, "gold")
    release, reports = Release(spark, location), Release(spark, f"{location.rstrip('/')}_reports")
    build = build_gold(spark, base, now, stop_on_error=False, run_suite=False, release=release)
    raw = {name: read_table(spark, base, name) for name in (*BRONZE_TABLES, "met_control")}
    tables, persisted = with_silver_models({**raw, **build.tables})
    contracts = [c for name, (_, required, unique) in gold.GOLD_CONTRACTS.items() for c in contract_checks(name, required, unique)]
    gates = run_checks(tables, [*contracts, *declared_suite()], failures_path=f"{reports.folder}/failing_rows")
    for df in persisted:
        df.unpersist()
    blocked = not gates.filter("blocking").isEmpty()
    if not blocked:
        release.finish()
    of_contract = F.col("check_name").contains(".")
    checked = F.create_map(*[F.lit(x) for pair in CHECKED_TABLES.items() for x in pair])
    report = reports.write(gates.select(
        F.when(of_contract, F.substring_index("check_name", ".", 1)).otherwise(checked[F.col("check_name")]).alias("table_name"),
        F.substring_index("check_name", ".", -1).alias("gate"), F.when(of_contract, "contract").otherwise("check").alias("gate_type"),
        "severity", "failures", "passed", "blocking", F.lit(not blocked).alias("published")), "build_report")
    reports.finish()
    return report
