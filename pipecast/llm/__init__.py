"""Preparing text for training language models: filtering, de-duplication, scanning, packing, formatting.

Each module holds one operation that takes and returns DataFrames; ``queries``
applies them to the tables of a data folder and reduces their output to digests.
Nothing else in the library imports this subpackage.
"""
