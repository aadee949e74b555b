"""Relational operators that Spark lacks, or that need special handling for skewed keys.

They contain no clinical domain logic. All are exact: none drops, caps or samples rows.
"""
