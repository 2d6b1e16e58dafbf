"""Models trained on fraud labels, case notes and spending history."""
