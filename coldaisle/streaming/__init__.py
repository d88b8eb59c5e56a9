"""Structured Streaming consumers of the event topics.

Duplicate and late events may arrive at any time, so no consumer uses a watermark by default. Message IDs are kept in
Spark's state store (see ``memory``); all other state is kept in the tables that the consumers write.
"""
