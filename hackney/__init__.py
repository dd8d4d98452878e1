"""hackney: trip-record analytics as composable Spark DataFrame jobs.

The package lands raw taxi-meter feeds (typed Parquet or CSV text), cleans them,
stores them partitioned by pickup date and publishes reports on fares,
distances, tips, party sizes, durations, zones and data quality.  Every job is a
plain ``DataFrame -> DataFrame`` function or a thin job around Spark's own
readers and writers, so Catalyst plans the work and the caller owns the session.

Layout:

* ``hackney.schema``     column names and types of the feeds and reports
* ``hackney.functions``  column expressions (parsing, derived fields, rounding)
* ``hackney.operators``  reusable filters, aggregates, reshaping and checks
* ``hackney.sources``    table loaders, CSV/Parquet readers and sinks
* ``hackney.plans``      the batch jobs and reports
* ``hackney.streaming``  Structured Streaming versions of the jobs
"""
