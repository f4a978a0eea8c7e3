"""Text corpus operators: cleaning, deduplication, scoring and packing of training documents.

Each module holds one operator with its own general interface; ``queries``
applies them to whole tables of a dataset folder. Nothing outside this
subpackage imports it.
"""
