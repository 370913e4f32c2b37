"""rxcollate: collate archived drug-code directory snapshots with Spark.

Turns landed snapshots of a national drug-code directory, published over the
years in three formats, into a drug directory (last known names and schedule
of every code) and an ingredient directory (every ingredient record ever
listed), then classifies codes as opioid / recovery drugs and into
child-psychiatric categories. Everything is DataFrame operations.
"""

__version__ = "0.1.0"
