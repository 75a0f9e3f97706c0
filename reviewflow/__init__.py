"""reviewflow: distributed product-review analytics and data quality on Spark.

Reads review feeds (Parquet tables or landing JSON lines), cleans ratings,
names and texts, validates every row, summarises ratings, flags anomalous
products, loads accepted rows with an audit log of rejections, and maintains
the stored table with versioned rewrites, incremental and streaming loads.
"""

__version__ = "0.1.0"
