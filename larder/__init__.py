"""larder: Spark jobs for cleaning and analysing product catalogue exports.

Sub-packages:

* ``functions``  Column expressions: typing text, nutrient JSON, calories,
  labels, row JSON.
* ``operators``  DataFrame-to-DataFrame steps: projections, filters, keyed
  deduplication, reports, top-k and stage counts.
* ``sources``    Readers and writers: Parquet tables, CSV, JSON Lines,
  partitioned Parquet, and raw export lines.
* ``plans``      The jobs, composed from the operators, and one function per
  report taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
