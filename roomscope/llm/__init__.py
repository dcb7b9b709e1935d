"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with a general interface, and a thin job that
applies it to the stored ``documents``, ``labels``, ``benchmark`` or
``conversations`` table.
"""
