"""DataFrame operators shared across jobs. Each is robust to key skew."""
