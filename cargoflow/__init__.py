"""Spark-native analytics for parcel-carrier and warehouse operations.

Every public function maps DataFrames to DataFrames (or Columns) and leaves
planning to Catalyst: loading and validation (``sources``), reusable column
expressions (``functions``), distributed building blocks such as ordered
dedup and exact global ranking (``operators``), the business analyses,
views, dashboards and jobs (``plans``) and the tracking-scan streams
(``streaming``).
"""

__version__ = "0.1.0"
