"""Regression, classification and clustering models for the tests in the report."""
