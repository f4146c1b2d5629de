"""repopulse: code-hosting activity analytics on Apache Spark.

The package ingests paged API responses of a code-hosting service (projects,
memberships, commits, merge requests and issues), normalises and upserts them
into a Parquet snapshot, and answers the dashboard, project, member and export
reports over that snapshot with plain DataFrame operations.

Layout:

* ``schemas``    -- fixed schemas of the stored tables and of the raw API records.
* ``sources``    -- reading the snapshot, fetching and decoding API pages.
* ``functions``  -- column expressions shared by the jobs (filters, days, previews).
* ``operators``  -- DataFrame -> DataFrame building blocks (filters, reports,
                    drill-downs, normalisation, upsert, data quality, estimates).
* ``plans``      -- multi-step batch jobs (nightly sync, export, report bundles).
* ``streaming``  -- Structured Streaming versions of the fetch monitor, the
                    commit upsert and the daily commit counts.
"""

__version__ = "0.1.0"
