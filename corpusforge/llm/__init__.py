"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames. ``queries`` applies
them to a folder of tables; ``corpus_pipeline.py`` at the top of the
repository chains them into one corpus build.
"""
