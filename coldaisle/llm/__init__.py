"""Preprocessing of text corpora and embeddings for language model training.

Each module implements one DataFrame operator. ``queries`` applies them to the tables in a data directory.
"""

from coldaisle.session import register_module_by_value

register_module_by_value(__name__)
