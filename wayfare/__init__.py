"""wayfare: Spark jobs for weighted, hierarchical travel-diary survey data.

Sub-packages:

* ``functions``  column expressions and the survey code tables
* ``operators``  ``DataFrame -> DataFrame`` building blocks (ids, exclusions,
  sequences, shares, trip chains, households, quality checks)
* ``sources``    readers for Parquet tables, Latin-1 CSV files and spreadsheet
  workbooks, the delivery manifest and the semicolon export
* ``plans``      the survey jobs of both editions and the reports built on them
* ``streaming``  incremental intake and continuously revised reports
"""

__version__ = "0.1.0"
