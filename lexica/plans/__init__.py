"""Whole jobs over a folder of project tables.

Every job takes ``(spark, data_dir)`` first, reads the tables it needs with
their declared schemas and returns a DataFrame.  Jobs that write files take
their output folders as arguments; when none is given they write to a new
folder under the session's shared checkpoint folder.
"""
