"""Streaming jobs that apply the batch operators to new files in a source table's folder.

Each job takes ``data_dir`` and ``store_dir`` like a batch job, plus a ``Pace``. It
processes the available files and returns the table it maintains. Rerunning with the same store
resumes where the last run stopped. No job uses a watermark, as late data must never be dropped.
"""
