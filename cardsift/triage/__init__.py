"""The core triage pipeline: enrichment, feature engineering, queueing, decisioning and actions."""
