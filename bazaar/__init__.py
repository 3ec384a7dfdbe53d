"""bazaar: commerce analytics marts on Spark.

Raw shop tables (customers, orders, order lines, catalog, campaigns, reviews,
suppliers, stock ledger and snapshots) are cleaned into staging models, built
into dimensions, facts and reports, and checked with data-quality rules, all
as DataFrame functions made of Spark's own expressions.
"""

__version__ = "0.1.0"
