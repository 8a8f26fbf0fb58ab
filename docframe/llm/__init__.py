"""Preparation of text corpora for language-model training.

Each module holds one operator over a DataFrame of documents: near-duplicate
and repeated-passage removal, benchmark decontamination, quality rules and a
quality classifier, byte-level BPE, secret, personal-data and URL checks, and
WARC archives. ``jobs`` applies them to a folder of tables.
"""
