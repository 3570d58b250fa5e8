"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface and, at its end, a job that
applies it to the ``documents`` or ``pages`` table in a given folder.
"""
