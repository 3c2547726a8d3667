"""Text corpus preparation for language-model training.

Toxicity and language classifiers, language-model scoring, exact and near
duplicate detection for documents and lines, benchmark decontamination, token
counting, source mixing, vector search and token files. Every operator takes
DataFrames and keeps its work in Spark tasks over bounded Arrow batches.
"""
