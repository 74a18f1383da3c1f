"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over tables of documents or conversations; `queries`
applies them to a tables folder with production parameters.
"""
