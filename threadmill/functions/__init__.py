"""Column expressions and a lightweight per-page HTML parser."""
