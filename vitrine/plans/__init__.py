"""Runnable jobs: ``job(spark, base_dir, **params) -> DataFrame``.

Each job reads the raw tables it needs from ``base_dir`` (``<base_dir>/<table>.parquet``)
and returns its result as a DataFrame. Time parameters default to ``AS_OF`` so
that results are reproducible; pass ``now=`` to run as of another time.
"""

from vitrine.plans.params import AS_OF

__all__ = ["AS_OF"]
