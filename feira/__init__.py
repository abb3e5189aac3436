"""Marketplace analytics on Spark: raw feeds to silver tables, marts, checks and customer segments.

Every job is a function of ``(spark, source)`` that returns a DataFrame. ``source`` is the directory
containing the input tables, or a :class:`Shop` built from DataFrames. Jobs that persist their
output also take ``work_dir``; reuse the same directory to resume or continue a run, and use
:func:`read_table` to read the output.
"""

from feira.session import build_session
from feira.sources.releases import read_table
from feira.sources.shop import CatalogShop, Shop

__all__ = ["CatalogShop", "Shop", "build_session", "read_table"]
