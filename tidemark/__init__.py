"""tidemark: keep a keyed table fresh and record how it changed, on Apache Spark.

The library covers the life cycle of a keyed table whose rows are refreshed by an
external enrichment service:

* ``sources``   declared schemas, typed reads and single-write table sinks;
* ``functions`` column expressions shared by the operators (answer gate, text folding, UTC time);
* ``operators`` DataFrame-to-DataFrame building blocks (change feed, SCD2 history, updates, reports);
* ``plans``     runnable jobs of ``(spark, root)`` that read the tables under ``root`` and
  return a DataFrame, writing their durable outputs once to the checkpoint folder;
* ``streaming`` Structured Streaming jobs over feed and answer files.

Every operator is expressed with the DataFrame API so Catalyst can prune columns, push
filters into the Parquet scan and pick join strategies; Python runs per row only in the
enrichment call and in Unicode folding of maker names.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
