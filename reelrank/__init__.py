"""reelrank: collaborative-filtering jobs on Spark DataFrames.

The library ingests rating events and a movie catalog, keeps them as keyed
tables, trains explicit- or implicit-feedback ALS models, ranks the movies each
user has not rated yet, and answers per-user reports of rated and recommended
titles.  Every job is a DataFrame or Structured Streaming plan, so the same code
runs on a laptop and on a large cluster.

Layout:

* ``functions``  column expressions (line parsing, trimming, int guards)
* ``sources``    table readers, catalog text, snapshot folders
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole jobs over a folder of tables, one function per job
* ``streaming``  incremental versions of the ingest, parse and upsert jobs
"""

__version__ = "0.1.0"
