"""Transformations and models over DataFrames, independent of where the data is stored."""
