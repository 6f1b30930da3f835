"""Tokenization, decoding and binary storage of token ids."""
