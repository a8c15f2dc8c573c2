"""Jobs that turn raw text tables into training data for language models.

Operators take and return DataFrames; ``aerolake.llm.queries`` applies them to
the tables of an input folder.
"""
