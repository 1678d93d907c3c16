"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrame to DataFrame with
its parameters. :mod:`diskfleet.llm.queries` applies them to the tables of a
folder.
"""
