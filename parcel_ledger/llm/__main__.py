"""The command line of the corpus jobs: `python -m parcel_ledger.llm JOB --source-dir ... --output ...`."""

import sys

from parcel_ledger.__main__ import main
from parcel_ledger.llm.conversation_repair import repaired_conversations
from parcel_ledger.llm.extraction import page_texts
from parcel_ledger.llm.near_duplicates import near_duplicate_groups
from parcel_ledger.llm.neighbours import nearest_neighbours
from parcel_ledger.llm.personal_data import personal_data_spans
from parcel_ledger.llm.quality_classifier import quality_scores
from parcel_ledger.llm.quality_rules import quality_rule_verdicts
from parcel_ledger.llm.sentence_pieces import (
    likeliest_pieces,
    piece_round_trip,
    token_counts,
)
from parcel_ledger.llm.simhash import simhash_groups
from parcel_ledger.llm.spelling_variants import spelling_groups
from parcel_ledger.llm.token_output import packed_sequences, token_files

CORPUS_JOBS = (
    page_texts,
    quality_scores,
    quality_rule_verdicts,
    near_duplicate_groups,
    simhash_groups,
    spelling_groups,
    repaired_conversations,
    personal_data_spans,
    token_counts,
    piece_round_trip,
    likeliest_pieces,
    packed_sequences,
    token_files,
    nearest_neighbours,
)

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in CORPUS_JOBS}))
