"""Operators for preparing training corpora: near-duplicate removal, language
and toxicity scoring, source mixing, vector search and sequence packing.

Each module holds one operator that takes and returns DataFrames;
``rillet.llm.queries`` applies them to the tables of a folder.
"""
