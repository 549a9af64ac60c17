"""Column expressions and the small per-record codecs they need."""
