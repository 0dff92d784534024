"""carepay: healthcare-payments ingest and analytics on Apache Spark.

Two datasets flow through the library:

* inpatient charges: one CSV line per hospital and diagnosis-related group
  (DRG), arriving as topic messages or landed CSV files;
* physician payments: one wide CSV line per payment record from a
  manufacturer, arriving as topic messages.

Raw lines are parsed with built-in column expressions into typed records,
bad lines are quarantined with a reason, and one current row is kept per
key (latest message wins). Queries, reports, exports and streaming jobs
are plain DataFrame functions on top of those keyed tables.
"""

__all__ = ["schemas", "session", "jobs"]
