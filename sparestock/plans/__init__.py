"""Batch jobs: each reads its tables, applies operators, stores what it changes and returns rows.

All jobs take the session, ``data_dir``, which holds the source tables, and ``store_dir``, which
holds what earlier jobs have stored. Without ``store_dir`` a job starts from the source tables
alone and writes to a throwaway store.
"""
