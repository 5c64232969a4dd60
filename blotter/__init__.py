"""blotter: police incident analytics on Spark.

The library merges differently shaped city incident feeds into one typed
master table, cleans and classifies the rows into a curated table, publishes a
star schema, and offers the profiling, sampling and reporting jobs analysts
run on top.  Everything is expressed with DataFrame operations so that Catalyst
plans it and the work spreads over the cluster.

Subpackages:

* ``sources``   -- reading feeds and files, writing tables, catalog access
* ``functions`` -- column-level parsing and the rule-based classifiers
* ``operators`` -- DataFrame-level building blocks (numbering, dedupe, star
  schema, exploration, sampling, reports, quality checks)
* ``plans``     -- the jobs: master, curation, star publishing, sample export,
  and one function per named query
* ``streaming`` -- the incremental daily-count job
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
