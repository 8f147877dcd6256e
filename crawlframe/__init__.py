"""crawlframe: a Spark-native engine for config-driven list crawls.

Site configs, stored responses, fetch tasks and queue traffic are DataFrames.
Every operator is a plain function from DataFrames to a DataFrame, so whole
crawls compose with ``df.transform`` and run as ordinary Spark plans.
"""

from crawlframe.session import build_session, shared_dir
from crawlframe.tables import read_table

__all__ = ["build_session", "shared_dir", "read_table"]
