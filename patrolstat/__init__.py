"""patrolstat: incident analytics on Spark.

Reports over large tables of time-stamped, geolocated police incident records
and their lookups (reverse geocoding, income by ZIP code, police stations),
written as lazy DataFrame plans so Catalyst and adaptive execution choose the
physical strategy.

Layout:

- ``sources``: readers and writers for CSV and Parquet, table loading.
- ``functions``: column expressions (date parsing, code parsing, labels,
  day segments, ellipsoidal distance).
- ``operators``: reusable ``DataFrame -> DataFrame`` steps (filters, lookup
  joins with a selectable strategy, counts, ranks, top-k).
- ``plans``: the reports themselves, each also available as a job taking a
  session and the folder that holds the tables.
- ``streaming``: the incremental forms of the reports over arriving files.
"""

__version__ = "0.1.0"
