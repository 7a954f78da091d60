"""Tokenize texts, count tokens and store token ids for training."""
