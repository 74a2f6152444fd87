"""Text corpus preparation for language model training: filtering, deduplication, scoring, tokenisation and packing.

Operators select only the columns they need, so extra input columns cannot cause name collisions. Nothing else in
the library imports this subpackage.
"""
