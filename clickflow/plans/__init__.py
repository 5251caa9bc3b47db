"""End-to-end jobs. Each is a function of (spark, tables_root) returning a DataFrame.

``tables_root`` is the folder holding the input tables (``<name>.parquet``).
Jobs that stream write their output under the session's checkpoint folder and
return the written table.
"""
