"""Exact Jaccard similarity self-join of a corpus on word shingles.

Three filters prune candidates before two sets are compared, and none of them produces false negatives:

1. ``sieve`` drops documents with too many shingles that occur in no other document.
2. ``neighbourhoods`` groups sets that share one of their rarest shingles into cells of bounded size (prefix filtering).
3. ``count_tree`` indexes a cell's sets as count vectors in an R-tree, which gives an upper bound on pairwise overlap.

``join`` runs the filters and verifies the remaining candidate pairs.
"""
