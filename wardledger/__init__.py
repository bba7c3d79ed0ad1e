"""Hospital billing and patient follow-up reporting on Apache Spark."""

from wardledger.periods import Period
from wardledger.session import build_session
from wardledger.sources.tables import open_tables

__all__ = ["Period", "build_session", "open_tables"]
