"""Read raw and lookup tables, and store and publish the tables built from them."""

from tierforge.sources.lake import Lake
from tierforge.sources.raw import Inputs, Sources
from tierforge.sources.tables import StoredTable

__all__ = ["Inputs", "Lake", "Sources", "StoredTable"]
