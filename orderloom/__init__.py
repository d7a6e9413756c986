"""Sales ETL on Spark: builds a keyed data model and reports from packed exports."""

from orderloom.model import SalesModel
from orderloom.session import build_session
from orderloom.sources.store import Store

__all__ = ["SalesModel", "Store", "build_session"]
