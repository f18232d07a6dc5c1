"""Text preprocessing for language models: filtering, deduplication, mixing, formatting and packing.

Operators take DataFrames with the columns listed in their docstrings and are independent of the
input partitioning. ``jobs`` applies them to a directory of tables. Nothing else in the library
imports this subpackage.
"""
