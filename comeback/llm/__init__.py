"""Text preprocessing for language-model training: filter, deduplicate, mix, tokenize and pack.

Nothing else in the library imports this package. ``jobs`` applies each operator to the tables in a data directory.
"""
