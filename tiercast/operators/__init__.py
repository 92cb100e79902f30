"""DataFrame transformations.

The central table is the *panel* ``(unique_id, ds, y)``. Operators assume that tables grow in the
number of series, while the length of each series is bounded by the calendar. A series' distinct
rows may therefore be collected into one task or array, but the rows of a whole store or level, or
the duplicates of one row, never are.
"""
