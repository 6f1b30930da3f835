"""Document classifiers that train on a bounded sample of labelled texts and then score the full corpus."""
