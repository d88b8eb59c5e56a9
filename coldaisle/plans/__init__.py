"""Lazy, reusable DataFrame plans over an estate: flattened child tables, operational views and scope filters."""
