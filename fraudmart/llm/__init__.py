"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator. All of them take a DataFrame of documents and
return one; none keeps a corpus-sized object on the driver or in one task.
"""
