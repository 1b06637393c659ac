"""Jobs over a folder of raw tables: each takes ``(spark, root)`` and returns a DataFrame.

``marts``, ``experiments``, ``reporting`` and ``governance`` compute results lazily;
``lakehouse``, ``refresh``, ``incremental`` and ``ledger`` write bronze, silver, gold,
reports and run history under a warehouse folder.
"""
