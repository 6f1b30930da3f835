"""Detect and redact personally identifiable information (PII) using only built-in functions.

``rules`` detects unambiguous matches. ``labelers`` generates further candidate mentions and collects votes from
regex, gazetteer and context labelers. ``learning`` estimates the reliability of each vote from a corpus, and
``spans`` applies the results.
"""
