"""Approximate nearest neighbour search over embeddings, using one-bit quantization of randomly rotated vectors."""
