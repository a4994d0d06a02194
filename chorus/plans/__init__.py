"""Whole jobs: read once, write datasets, return what they produced."""
