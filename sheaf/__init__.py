"""sheaf: grouped statistics and clustering on large tables, written as Spark DataFrame jobs.

Two domains are covered: a movie catalogue with user ratings, and flow-cytometry samples with
per-cell measurements. The building blocks live in ``functions`` (column expressions),
``sources`` (tables, delivered text lines and report files), ``operators`` (gating, tag
expansion, roll-ups, per-group top-N, per-group fractional trimming and k-means), ``plans``
(the end-to-end jobs composed from them) and ``streaming`` (the same jobs kept current over
arriving data).
"""

__version__ = "0.1.0"
