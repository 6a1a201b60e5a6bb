"""Operators for preparing text corpora that language models train on."""
