"""Measure how de-identification rules affect the utility of released data."""
