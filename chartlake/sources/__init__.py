"""Data sources and storage: API searches, archives, logs and the table store."""
