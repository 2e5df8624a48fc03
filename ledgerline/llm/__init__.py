"""Preparing web text for language-model training.

Each module holds one operator that takes and returns DataFrames: quality
rules, licence scans, web archives, language identification, byte-level BPE,
url filters, packing, nearest binary codes, near-duplicate detection and
secret scans. :mod:`ledgerline.llm.jobs` applies them to whole tables.
"""
