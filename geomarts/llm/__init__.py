"""Preparing text corpora for language-model training.

Each module holds one operator over a DataFrame of documents, pages or
messages: de-duplication, decontamination, quality selection, personal data,
token counts, packing, sharding, web archives and chat formatting.
``geomarts.llm.jobs`` applies them to the tables of a data folder.
"""
