"""Card-fraud screening and triage on Apache Spark."""
