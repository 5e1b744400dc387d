"""Preparation of text corpora for language-model training.

Each module holds one operator with its general interface, and a query function
of ``(spark, folder)`` that applies it to a whole table of that folder.
"""
