"""Usage metrics of a business-intelligence server, computed with Spark."""

from viewmeter.session import build_session
from viewmeter.sources.repository import Repository
from viewmeter.sources.store import Store

__all__ = ["Repository", "Store", "build_session"]
