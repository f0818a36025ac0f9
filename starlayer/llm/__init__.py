"""Preparation of text corpora for language-model training.

Each module holds one operator over a ``documents`` or ``embeddings`` table and
a thin query of ``(spark, folder)`` that applies it to the whole table.
"""
