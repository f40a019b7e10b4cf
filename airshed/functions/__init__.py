"""Column expressions for both batch and streaming queries.

Larger expressions are built as SQL strings from column names. Every `Column` operation is a call into the JVM, and
hundreds of them would take longer than processing a small batch.
"""
