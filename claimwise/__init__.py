"""claimwise: medical-claims analytics on Apache Spark.

Tables of patients, insurers, hospitals, claims, medical services, service
statuses, payments and premiums are read as Spark DataFrames.  Every report,
view, audit, bulk change and claim-lifecycle rule is a function that returns a
lazy DataFrame, so Catalyst plans the whole job and the same code runs on one
machine or a cluster.
"""

from claimwise.schema import TABLE_NAMES, FEED_NAMES
from claimwise.sources.tables import Tables, load_tables

__all__ = ["TABLE_NAMES", "FEED_NAMES", "Tables", "load_tables"]
