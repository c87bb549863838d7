"""Spark operators and jobs for a yearly pollution-and-health panel on a one-degree grid.

Feeds of daily air quality, facility release reports, cancer incidence and census-tract life
expectancy are cleaned, resolved against a place gazetteer, snapped to integer latitude/longitude
cells and joined into a ``(year, lat, lon)`` panel. On that panel the library computes moving-average
features, statistical profiles, principal components, stratified splits, elastic-net feature
rankings and one boosted regression model per health outcome.

Every function takes and returns Spark DataFrames; nothing is materialised on the driver beyond
schema-sized results (category lists, null counts, model parameters).
"""

__all__ = ["functions", "sources", "operators", "plans"]
