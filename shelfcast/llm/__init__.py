"""Operators that prepare a text corpus for language-model training.

Each operator accepts any DataFrame with its required columns and ignores other columns, regardless of their names.
`jobs` applies the operators to the tables in a data directory, and `python -m shelfcast.llm` runs those jobs.
"""
