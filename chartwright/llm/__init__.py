"""Operators that prepare text corpora for training language models.

Nothing else in Chartwright imports this subpackage, so its extra dependencies are optional.
"""
