"""Order warehouse, late-delivery reports and risk models on Apache Spark."""

from shiplag.session import get_spark
from shiplag.sources.warehouse import Warehouse, open_warehouse

__all__ = ["Warehouse", "get_spark", "open_warehouse"]
