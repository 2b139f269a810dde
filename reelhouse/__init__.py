"""reelhouse: a PySpark engine that keeps a film and television catalog current and
analyses it.

The catalog is a set of Parquet tables (movies, shows, four credit tables, an audit
log, a fetch ledger, landed id exports and landed lookup responses).  Everything is
expressed with the DataFrame API so Catalyst can push filters into the scans, prune
columns and pick join strategies; Python runs on executors only where a lookup
function has to call an outside service.

Layout:

* ``functions``  column expressions (dates, keys, labels, number formats)
* ``sources``    table schemas, the layered catalog, exports, responses, fetching
* ``operators``  DataFrame -> DataFrame building blocks (payload flattening, merges,
                 deduplication, quantiles, binning, profiling)
* ``plans``      named queries and jobs over a catalog folder
* ``streaming``  Structured Streaming versions of discovery and loading
"""

__version__ = "0.1.0"
