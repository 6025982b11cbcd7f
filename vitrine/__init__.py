"""vitrine: Spark-native operators and jobs for museum open-access collection data.

The package turns raw collection exports (a wide CSV export, a JSON dump, image
service responses, run metadata) into checked Bronze, Silver and Gold tables.

Layout:

* ``functions``  scalar Column builders (keys, text cleaning, error classes).
* ``operators``  generic DataFrame -> DataFrame operators: dedup, aligned explode,
  conformed union, keyed merges, data-quality checks, profiling, graph components.
* ``sources``    readers and writers: wide CSV, JSON documents, archives, NDJSON,
  the Bronze envelope, landing-file validation.
* ``museum``     the museum model: field maps, Silver and Gold models, enrichment
  state transitions, audits, composed from the generic operators.
* ``plans``      runnable jobs ``(spark, base_dir, **params) -> DataFrame`` that read
  the raw tables of a data folder and run one model, load, report or check.
* ``streaming``  Structured Streaming forms of the loads and monitors.
"""

__all__ = ["functions", "operators", "sources", "museum", "plans", "streaming"]
