"""Operators that turn raw text corpora into training data for language models.

Each module holds one operator on DataFrames; ``corpus`` has the ready-made
jobs that apply them to whole tables.
"""
