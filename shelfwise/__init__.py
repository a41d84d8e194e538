"""shelfwise: Spark jobs for product-catalog feeds and warehouse inventory exports.

The library turns raw feed pages, landed catalog records and warehouse CSV
objects into curated, labelled tables, and derives history, quality and
inventory reports from them.  Every job is a plain function over DataFrames,
so Catalyst sees one declarative plan per job.
"""

__version__ = "0.1.0"
