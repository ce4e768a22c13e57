"""Data sources and sinks: landing directories, the message topic, tables and the quarantine."""
