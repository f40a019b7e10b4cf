"""Text corpus preprocessing for language model training.

The operators take and return DataFrames of documents with a `text` column and usually a `doc_id`. They handle
edge cases consistently: null text is treated as empty, duplicate rows are separate documents, empty input gives
empty output, and an output column replaces an input column of the same name.
"""
