"""Monitoring reports for input data, the review agent and decision quality."""
