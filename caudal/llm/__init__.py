"""Text preprocessing for language model training: filtering, deduplication, mixing, scoring and packing.

The operators take a DataFrame of documents (integer ``doc_id``, ``text``) or of embeddings (integer ``vec_id``,
``label``, ``embedding``). ``queries`` applies each operator to the tables in a data directory. Nothing else in the
library depends on this package.
"""
