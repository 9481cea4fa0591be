"""Text corpus and embedding preprocessing for language model training.

Documents have ``doc_id`` and ``text``, pages ``url`` and ``html``, and embeddings ``vec_id`` and ``embedding``.
Every operator returns empty output for empty input. Operators that add columns preserve all input columns, but
overwrite any that share a name with an output column. Nothing else in the library imports this package.
"""
