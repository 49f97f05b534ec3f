"""tidemark: Spark-native price and news analytics for daily equity direction studies.

The library is a set of DataFrame-in, DataFrame-out operators over long tables keyed by
``symbol``: curated ingestion of bar and news deliveries, technical indicators, news
sentiment roll-ups, the price/news join, training-set preparation, per-symbol model jobs,
forecast evaluation and paired comparisons of model variants.
"""

__version__ = "0.1.0"
