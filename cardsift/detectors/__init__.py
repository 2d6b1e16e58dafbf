"""Point-in-time signals that implement the fraud policy, one module per fraud pattern."""
