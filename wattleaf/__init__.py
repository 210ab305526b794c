"""wattleaf: factory electricity and water metering analytics on Spark.

The library turns raw meter readings, consumption targets, target requests and
device notifications into clean tables, day and month marts, and the reports a
metering dashboard shows. Every job is a Spark DataFrame plan; per-row Python
is not used on the hot path.

Layout:
    sources    -- declared schemas, table readers and writers
    functions  -- Column-level helpers (UTC calendar, tariffs, code cleanup)
    operators  -- reusable multi-step operators (latest-by, running totals,
                  skew-safe gaps and sessions, table swaps)
    plans      -- the metering jobs, each a function of DataFrames
    streaming  -- Structured Streaming versions of the feed jobs
    jobs       -- every job as a function of (spark, table folder)
"""

__version__ = "0.1.0"
