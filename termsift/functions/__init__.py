"""Column-level building blocks: tokenisation, statistics and formatting."""
