"""claimgate: quality-gated nightly claims batches on Spark.

Dated snapshot and event drops are loaded with row lineage, checked against
row contracts, evaluated by a declarative register of controls, recorded as
audit evidence, and promoted into curated state and daily marts only when no
blocking control failed. Every operator is a DataFrame-to-DataFrame function;
reading and writing stay in ``claimgate.sources`` and ``claimgate.plans``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
