"""Text corpus preparation for language model training. Nothing else in the library imports this.

Unless documented otherwise, operators read the `doc_id` and `text` columns, treat null text as
empty, and return one result per input row, even for duplicate rows or ids. Empty input produces
empty output. Tasks process a few megabytes of text at a time but never split a document, so a
larger document can need up to about 50 times its size in memory.
"""
