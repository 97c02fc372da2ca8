"""emporium: a Spark-native analytics engine for marketplace order data.

Raw order, line, payment, review, customer, product, seller, translation and
geolocation extracts are cleaned into a star-schema warehouse (four dimensions,
three facts) and answered with composable DataFrame reports, recommendations,
data-quality checks, approximate sketches, streaming jobs and learned models.

Layout:
    sources/    reading extracts (Parquet, CSV) and the snapshot warehouse store
    functions/  shared column expressions (money, dates, distances, orderings)
    operators/  generic DataFrame operators (dedup, keys, ranking, sketches, pairs)
    plans/      the warehouse build and every report built on it
    streaming/  Structured Streaming jobs over arriving extract rows
    jobs        one entry per named query, taking (spark, raw_dir)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
