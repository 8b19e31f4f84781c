"""Corpus preparation for language-model training: filtering, deduplication, redaction and packing of text.

Every operator takes and returns DataFrames. Work on single texts runs in Arrow batches inside tasks; what has
to meet across texts (counts, fingerprints, filters) is shuffled by key after it has been summed per task.
"""
