"""DataFrame-in, DataFrame-out operators over log lines and records."""
