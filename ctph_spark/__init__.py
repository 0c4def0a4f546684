"""Fuzzy-hash (CTPH) similarity search on Spark DataFrames.

Digests look like ``block_size:signature:double_signature``. The package
validates and indexes them by 7-character substrings, finds the pairs that
can match with one equi-join on (scale, gram), scores only those pairs, and
builds reports, clusters and streaming jobs on top of that match set.
"""
