"""Detection and redaction of personally identifiable information (PII) and credentials.

``candidates`` generates possibly overlapping spans and extracts format and context features.
``model`` trains and calibrates gradient-boosted trees on labelled spans, by default the synthetic
data from ``examples``. ``redaction`` evaluates the trees as a SQL expression, so a corpus is
processed in the JVM, in one pass and without a shuffle.
"""
