"""Input tables, text files and the stored tables written by the jobs."""

from .store import Store, checkpointed, shared_root
from .tables import read_table

__all__ = ["Store", "checkpointed", "read_table", "shared_root"]
