"""Preparation of text corpora for training language models: duplicates, languages,
personal data, secrets, licences, benchmark leaks, quality, scoring and tokenising.

Every operator takes a DataFrame with an id column and a text column and returns a
DataFrame of its own columns, so further columns of the input never clash with them.
"""
