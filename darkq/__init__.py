"""darkq: DNS background-radiation analytics on Apache Spark.

Network telescopes record unsolicited DNS traffic.  This package turns
packet captures, decoded event feeds and stored question tables into
Spark DataFrames and reports: first-question extraction, name
normalisation, keyword labelling, frequency reports, source location,
behaviour profiles and streaming counters.

Modules
-------
functions   Column -> Column helpers (name normalisation, labels, IPv4 parsing).
sources     Readers and writers (capture files, question tables, CSV reports).
operators   DataFrame -> DataFrame building blocks (decode, reports, geo, feed).
plans       Whole jobs: ``job(spark, base_dir, **params) -> DataFrame``.
streaming   Structured Streaming jobs over the event feed.
"""

__version__ = "0.1.0"
