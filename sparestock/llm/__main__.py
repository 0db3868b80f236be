"""``python -m sparestock.llm JOB``: apply one corpus operator to a data directory."""

import sys

from sparestock.cli import main
from sparestock.llm import jobs

JOBS = [
    jobs.html_main_text,
    jobs.host_quality_rules,
    jobs.quality_scores,
    jobs.language_model_scores,
    jobs.line_dedup,
    jobs.minhash_near_dedup,
    jobs.embedding_near_dedup,
    jobs.embedding_index_recall,
    jobs.sentencepiece_round_trip,
    jobs.best_fit_packing,
    jobs.rendezvous_shards,
]

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
