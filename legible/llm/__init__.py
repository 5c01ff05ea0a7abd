"""Text preprocessing for language model training.

The operators clean, deduplicate, score, tokenize and pack a table of documents with an integer
``doc_id`` column and a ``text`` column. Nothing else in the library depends on this package.
"""
