"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this subpackage. It additionally requires the
``xxhash`` and ``tokenizers`` packages on both the driver and the executors.

Each operator reads only the specified columns. Other columns may have any name,
but are overwritten if they share a name with an output column. Empty input
produces an empty result with the usual schema.
"""
