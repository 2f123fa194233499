"""Reports and jobs over the trip, zone and book tables.

Every report and job is a function of ``(spark, source_dir)``, where
``source_dir`` is the folder holding the input tables as
``<name>.parquet``. Reports return lazy DataFrames; jobs publish a table and
return it read back. The smaller helpers next to them (rule lists, daily
counts, per-borough rollups) take and return DataFrames and can be reused
on any trips table.
"""
