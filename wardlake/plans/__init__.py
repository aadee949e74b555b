"""Table dependencies and the jobs that write the tables.

The transformations live in ``feeds``, ``silver``, ``gold`` and ``models``. This package only orchestrates them.
"""
