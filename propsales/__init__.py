"""propsales: property-sales analytics on Apache Spark.

The library keeps a table of property sales in step with nightly full feed
snapshots and reports on it.  Everything is expressed as DataFrame
transformations so that Catalyst plans the work and executors do it:

* ``sources``    read landed feed lines, headered CSV, the postcode lookup
                 text file and stored tables;
* ``functions``  column expressions (outward code, month buckets, feed-line
                 parsing, box and distance predicates);
* ``operators``  relational building blocks (filters, semi/anti joins,
                 payload reconciliation, sampling, spatial neighbours);
* ``sinks``      CSV and feed-form exports and the versioned table store;
* ``plans``      the named reports, data-quality checks and batch jobs;
* ``streaming``  Structured Streaming jobs over landed lines and snapshot
                 notices.
"""

__version__ = "0.1.0"
