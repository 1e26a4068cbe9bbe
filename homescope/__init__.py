"""homescope: property-listing analytics as Spark DataFrame jobs.

Layout:

* ``functions``  column-expression helpers (finite values, half-to-even rounding,
  null-keeping clamps, seeded hashes, number text) and the distributed exact
  quantile and rank-slice primitives.
* ``operators``  ``DataFrame -> DataFrame`` building blocks and model fitting,
  one module per domain (profiling, market, features, valuation, evaluation,
  run log, vectors, isolation forest, k-means, forests, network).
* ``sources``    table readers and raw CSV upload ingestion.
* ``streaming``  Structured Streaming versions of the incremental jobs.
* ``plans``      table-level jobs ``f(spark, root) -> DataFrame`` that read the
  stored tables under ``root`` and run one analysis end to end.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
