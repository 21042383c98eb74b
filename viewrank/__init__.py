"""Brand affinity over clickstream logs, as Spark DataFrame jobs.

The package matches page views to an item dictionary, measures how often and
for how long each visitor looked at each brand, ranks every visitor's leading
brands and writes the rankings as dated CSV reports.  It also builds seeded
synthetic clickstreams on Spark for load tests.

Layout:

* ``functions``  column expressions (timestamp parsing, URL keys, local days)
* ``sources``    table, CSV and text scans and sinks, raw log-line parsing
* ``operators``  DataFrame -> DataFrame building blocks (join, dwell, ranking,
  sessions, graphs, models, data quality, generators)
* ``plans``      end-to-end jobs over a folder of tables, one per report
* ``streaming``  Structured Streaming and incremental versions of the jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
