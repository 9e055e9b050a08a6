"""Text corpus preprocessing for language model training.

The operators take DataFrames with ``doc_id`` and ``text`` columns and ignore columns that they do not reference.
``queries`` applies each operator to a folder of tables. Nothing else in the library depends on this package.
"""
