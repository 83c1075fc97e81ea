"""The catalogue jobs and their reports.

Every report function takes ``(spark, tables_dir)`` and returns a DataFrame;
``tables_dir`` is the folder holding the Parquet tables. Jobs that write
files take an optional ``output_dir``; without it they write below the
shared output folder of the session (see ``larder.sources.files``).
"""
