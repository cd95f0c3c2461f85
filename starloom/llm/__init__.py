"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on a table of documents (or pages): packing,
near and exact duplicates, repeated passages, web archives, licences, toxicity,
source mixing, language identification, quality rules, benchmark decontamination,
periodic runs and spelling variants.  ``tables`` has the
ready-made jobs that read a folder of tables.
"""
