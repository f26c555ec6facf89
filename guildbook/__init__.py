"""Clean, enrich, version and search the member profiles of an association with Spark."""

from guildbook.session import build_session
from guildbook.sources.store import Store

__all__ = ["Store", "build_session"]
