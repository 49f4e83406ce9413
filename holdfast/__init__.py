"""Customer churn and retention analytics on Apache Spark."""

from holdfast.customer_base import CustomerBase
from holdfast.session import build_session
from holdfast.settings import Settings
from holdfast.sources.store import Store

__all__ = ["CustomerBase", "Settings", "Store", "build_session"]
