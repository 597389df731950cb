"""Operators for preparing language-model training data: cleaning, duplicate removal, tokenising and packing.

Each module holds one operator over a DataFrame of the caller's; ``queries`` applies them to whole stored tables.
"""
