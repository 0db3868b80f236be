"""Text corpus preparation for language model training: extract, filter, deduplicate, score and pack.

Each operator is a module of DataFrame transformations. ``jobs`` applies them to the tables in a
data directory. ``frames``, ``components``, ``tasks``, ``ragged`` and ``words`` provide shared
utilities. Nothing outside this package depends on it.

Documents have a ``doc_id`` (long) and a ``text`` column. An operator that adds columns overwrites
existing columns of the same name and preserves all others, regardless of their names.
"""
