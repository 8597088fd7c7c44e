"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text``; ``queries`` applies each to a data folder.
Nothing else in the library depends on this package.
"""
