"""DataFrame operators for spatio-temporal panels.

Each operator takes column names as arguments and returns a lazy DataFrame (or, for fitted models,
DataFrames of results). Only :mod:`geopanel.plans` knows the four feeds.
"""
