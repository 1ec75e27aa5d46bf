"""Order marts, account interest and governed customer tables, built with PySpark."""

from tallyhouse.session import build_session
from tallyhouse.sinks.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
