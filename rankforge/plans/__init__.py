"""Whole jobs over a folder of input tables.

Each public function takes a session and a tables folder (one Parquet dataset
per input table, see ``sources.tables``) and returns the job's result as a
DataFrame.  The ``*_job`` functions take explicit input and output paths and
write their results, for use from ``spark-submit``.
"""
