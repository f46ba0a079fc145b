"""sightline: review collection and account processing on Apache Spark.

Two families of jobs share this package:

* review collection - captured map-site pages (``page_snapshots``) become
  clean, de-duplicated review tables, CSV exports and collection reports;
* accounts - saved JSON account stores and a log of account requests
  (register, login, password update, delete) become a keyed account table and
  one outcome per request, in batch or as a stream.

Everything is expressed with DataFrames; the only Python that runs on
executors is the per-page HTML reader used by the extraction stage.
"""
