"""Preparation of large text corpora for language-model training.

Every module holds one operator that takes DataFrames and returns a
DataFrame; :mod:`eventide.llm.jobs` applies them to whole tables.
"""
