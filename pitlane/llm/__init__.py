"""Preparation of text corpora for language-model training: de-duplication, classifiers, mixing and packing."""
