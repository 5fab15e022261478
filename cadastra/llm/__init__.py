"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation over a table of documents or web pages:
license scanning, source mixing, near-duplicate classes, benchmark
decontamination, language identification, quality rules, repeated passages,
WARC archives, main-text extraction and sharding.
"""
