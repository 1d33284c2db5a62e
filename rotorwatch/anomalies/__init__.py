"""Anomaly detection beyond the basic fleet z-score, and triage of flagged anomalies."""
