"""Multi-operator plans: Markdown reports and the whole reporting job."""
