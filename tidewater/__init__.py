"""tidewater: Spark jobs for marine and fisheries data.

The package turns raw downloads of aquaculture statistics, fishery
indicators, in-situ ocean observations and crawled marine forecast pages
into clean, typed tables. Every job is a DataFrame program: Catalyst plans
it, the work runs on executors, and Python runs inside tasks only where the
built-in functions cannot express the step (HTML parsing, array-file
decoding).

Subpackages:

* ``functions``  column expressions (lenient numbers, identifiers, text rules)
* ``sources``    readers (CSV by header, typed CSV, file listings, HTML, arrays)
* ``sinks``      writers (CSV by key or source file, snapshots, documents)
* ``operators``  reusable relational steps (unpivot, joins, upserts, sequences,
  connected components)
* ``plans``      the jobs themselves, one module per dataset
* ``streaming``  incremental file ingestion with checkpoints and ledgers
"""

__version__ = "0.1.0"
