"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``; vectors are rows with an integer
``vec_id`` and an ``embedding``. Token ids are serialized as binary values of little-endian unsigned
32-bit integers and can be decoded with ``numpy.frombuffer(ids, "<u4")``.
"""
