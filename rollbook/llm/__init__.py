"""Prepare text corpora for language model training.

Operators take DataFrames and column names. Unless documented otherwise, they treat every input row as a
document, including duplicates and rows without an id, and treat null text as an empty string. Added columns
replace input columns of the same name; all other columns pass through unchanged.
"""
