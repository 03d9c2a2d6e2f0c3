"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface; ``queries``
applies them to a folder of tables with production settings.
"""
