"""Boosted-tree forecaster: fitting, persistence, scoring and the run registry."""
