"""tarmac: warehouse-building operators for PySpark and an airline on-time warehouse built from them.

Layers:

* ``tarmac.sources``   -- reading delivered files and tables, nulling missing-value tokens,
  writing tables (overwrite, append-only, CSV seeds, JDBC).
* ``tarmac.functions`` -- Column-level helpers (cleansing, typing, calendar, surrogate keys,
  rule-based decoding, manufacturer-name rules).
* ``tarmac.operators`` -- DataFrame operators (dimensional joins and unknown members, top-1 per
  key, exact similarity join, greedy leader clustering, data-quality checks).
* ``tarmac.plans``     -- the airline warehouse: raw loads, staging, dimensions, fact, tests,
  reports and audits, plus job entry points taking ``(spark, source_dir)``.
* ``tarmac.streaming`` -- Structured Streaming jobs that stage and load deliveries as they arrive.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
