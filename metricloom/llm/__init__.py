"""Preparation of training data for language models: deduplication, filters, mixing, packing.

Each module holds one operation over a table of documents or conversations. Every operation
reads whole texts, keeps its result whole at any size, and needs no state outside the folder
that ``spark.checkpoint.dir`` names.
"""
