"""Regression, classification and topic models fitted on DataFrames."""
