"""Structured Streaming jobs that keep warehouse tables up to date.

Platforms report and restate data that is months old, so no job uses a watermark and late rows are never dropped.
Each function starts a query and returns it. With the default trigger, the query stops after processing all
available data, and restarting it on the same warehouse resumes where it left off.
"""
