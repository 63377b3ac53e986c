"""Operators that turn a web corpus into training data for language models.

Filtering       ``url_filter``, ``quality``, ``toxicity``
Deduplication   ``minhash_dedup``, ``embedding_dedup``, ``substring_dedup``
Privacy         ``pii``
Assembly        ``mixing``, ``packing``, ``token_files``

``queries`` applies each operator to a directory of tables. Nothing else in the library depends on
this subpackage.
"""
