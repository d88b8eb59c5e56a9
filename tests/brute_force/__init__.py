"""Naive row-by-row reference implementations of the jobs that cannot be expressed in SQL."""
