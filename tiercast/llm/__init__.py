"""Text corpus preprocessing for language model training.

A *documents* DataFrame has ``doc_id`` and ``text`` columns, plus any additional columns. Unless an
operator documents otherwise, null text is treated as empty, ids may be null or duplicated,
additional columns pass through, and output columns overwrite existing columns of the same name.

Nothing else in the library depends on this subpackage.
"""
