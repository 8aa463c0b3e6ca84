"""Preparing text for training language models: filters, deduplication, decontamination and packing.

Every operator takes DataFrames and column names, works on all rows and whole
texts, and keeps its working tables in the session's shared folder (see
:mod:`flowgraph.llm.workspace`), so a lost executor costs a recomputation and
never a result.
"""
