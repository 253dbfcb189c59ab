"""Preparation of text for language-model training: filtering, deduplication, mixing, packing, archives.

Each module holds one operator over DataFrames; `jobs.py` applies them to the tables of a folder.
"""
