"""marketlens: order analytics for an online marketplace, built on Spark.

The package turns raw marketplace extracts (orders, order lines, buyers,
sellers, products, payments, reviews and an order-status event feed) into
reporting tables.  Every job is a lazy DataFrame plan: Catalyst prunes the
columns each job reads, pushes filters into the scans and picks the join
strategy; nothing is collected to the driver.

Subpackages:

* ``sources``   - typed table loading, CSV ingest and table publishing.
* ``functions`` - column expressions (calendar arithmetic, text, geography).
* ``operators`` - reusable relational building blocks (deduplication,
  top-n per group, as-of join, graph algorithms, frequent itemsets).
* ``plans``     - the reporting queries and whole jobs.
* ``streaming`` - continuous jobs over the order-status event feed.
"""

__version__ = "0.1.0"
