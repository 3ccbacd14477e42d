"""tunesmith: music-listening log analytics on Apache Spark.

The package builds three kinds of tables from raw listening logs and a song
catalog, all as Spark DataFrame jobs:

* a warehouse star schema loaded through typed staging tables
  (:mod:`tunesmith.plans.warehouse`),
* a data-lake star schema written as partitioned Parquet folders
  (:mod:`tunesmith.plans.lake`),
* tables keyed for a single lookup each, loaded with last-write-wins upserts
  (:mod:`tunesmith.plans.keyed`),

plus analyses over the plays (:mod:`tunesmith.plans.listening`,
:mod:`tunesmith.plans.quality`, :mod:`tunesmith.plans.graphs`,
:mod:`tunesmith.plans.estimates`, :mod:`tunesmith.plans.models`) and
streaming versions of the incremental jobs (:mod:`tunesmith.streaming`).
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
