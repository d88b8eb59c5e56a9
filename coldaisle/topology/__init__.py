"""Dependency graph construction, failure impact analysis, and cabling and backbone planning."""
