"""The reports. Each module offers plan functions over DataFrames and, for each
report, a job taking ``(spark, folder)`` that reads the tables from
``folder`` and returns the lazy result."""
