"""vhostwatch: audit a web-hosting fleet from tables with Spark.

The package grades captured HTTP responses against PCI-DSS header, cookie and
cache rules, scans WordPress file inventories for a plugin supply-chain
compromise, plans backup retention and orphan-dump clean-up, exports database
snapshots and watches a hosting setting for outages, in batch or as a stream.

Layout:

* ``functions`` - rule constants and reusable column expressions.
* ``sources``   - readers with fixed schemas, loaders that quarantine bad rows.
* ``operators`` - DataFrame-in, DataFrame-out rule operators per family.
* ``streaming`` - Structured Streaming forms of the monitor and the scans.
* ``sinks``     - report and snapshot writers.
* ``plans``     - end-to-end jobs taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
