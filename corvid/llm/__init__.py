"""Preparing text corpora for language-model training: language, copies, quality, mixing, packing."""
