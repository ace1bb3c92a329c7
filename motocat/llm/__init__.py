"""Corpus preparation for language-model training.

Each module holds one operator over tables of texts, vectors, URLs or chat
turns; ``queries`` applies them to whole tables.
"""
