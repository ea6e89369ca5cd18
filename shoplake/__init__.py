"""shoplake: commerce analytics on Apache Spark.

Loads an online shop's catalog, customer and order tables, checks their declared
constraints, enriches products from a paginated product-details feed and answers
business questions about sales, customers and stock, all as Spark DataFrame jobs.

Subpackages:
    functions  -- column-level helpers: exact money, text folding, dates, ranking
    sources    -- table access, CSV exports, the product-details feed
    operators  -- data-quality checks, typed loading, table publishing, graphs
    plans      -- business reports and analyses built from the operators
    streaming  -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
