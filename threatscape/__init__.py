"""Spark-native conservation-status analytics.

The package turns raw species assessments, range-map attribute files, a basin
range table and occurrence exports into one labelled species feature table,
then answers three questions over it: which taxonomic groups carry the highest
threatened share, how that share moves with geographic range size, and how well
a classifier predicts threatened status.

Layout:

* ``functions``  column expressions (missing tokens, name keys, number and flag parsing)
* ``sources``    readers for the raw exports, the dBASE range-file decoder, CSV export
* ``operators``  reusable DataFrame operators (aggregates, quantile bins, search, metrics)
* ``plans``      composed jobs: dataset build, dashboard views, model training and scoring
* ``streaming``  incremental range-file ingestion and streaming occurrence features
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
