"""Operators that prepare text corpora for training language models: secrets
and personal data, near duplicates, language identification, fingerprints,
source mixing, page text, token files, benchmark overlap and chat formats."""
