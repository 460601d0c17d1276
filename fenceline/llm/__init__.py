"""Operators that turn a corpus of documents into training data for language models.

Filtering: :mod:`.language`, :mod:`.quality`, :mod:`.licenses`, :mod:`.jaccard`, :mod:`.decontamination`.
Redaction: :mod:`.pii`. Embedding search: :mod:`.search`.
Training data layout: :mod:`.sharding`, :mod:`.packing`, :mod:`.token_shards`.

:mod:`.jobs` runs each operator on the tables in a source directory. Nothing else in the library imports this package.
"""
