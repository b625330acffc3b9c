"""Operators for preparing text corpora: cleaning, near-copy removal, scoring and packing for training.

Every operator takes DataFrames and the names of the columns it reads, so other columns never clash
with its own. Null texts count as empty unless an operator says otherwise.
"""
