"""Spark jobs that migrate, validate and report on a touring travel business's booking records.

Every job takes a Spark session and a source and returns a DataFrame; ``tourledger.jobs`` lists
them all.
"""

from tourledger.session import build_session
from tourledger.sources.store import Store

__all__ = ["Store", "build_session"]
