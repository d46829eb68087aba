"""Column expressions for feed text, JSON response bodies and football rules."""
