"""Operators that prepare text corpora for language-model training.

Each module holds one operator over long DataFrames: exact and near-duplicate removal, nearest
neighbours, byte-level tokenisation, main-text extraction, chat formatting, pseudonyms, repeated
passages, sequence packing and language identification.
"""
