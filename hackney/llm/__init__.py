"""Preparing text corpora for language-model training: filtering, linking, cleaning, mixing and packing."""
