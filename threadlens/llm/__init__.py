"""Operators for preparing text corpora to train language models on.

Each module holds one operator on DataFrames: benchmark decontamination,
near-duplicate detection, language identification, personal-data redaction,
repeated-passage removal over words and over bytes, language-model scoring,
sharding, byte-level BPE, nearest-neighbour search, alignment of two
tokenizers, hard-negative mining, and secret scanning. ``queries`` applies
them to the tables of a folder. Nothing else in the library imports this
package.
"""
