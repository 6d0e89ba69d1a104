"""Graph algorithms on edge DataFrames with bigint ``src`` and ``dst`` columns."""
