"""Preparing text for language-model training: deduplication, filtering, extraction, counting and packing.

Each module holds one operator on DataFrames and the report that applies it
to a folder of tables. Texts are read whole; nothing is sampled except the
bounded training rows of the two classifiers.
"""
