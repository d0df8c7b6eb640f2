"""Training-data operators: token counts, deduplication, decontamination,
filtering, extraction and mixing of text documents.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables of a folder.
"""
