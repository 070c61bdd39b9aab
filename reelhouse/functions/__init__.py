"""Column-level building blocks: lenient parsing, exact rounding, JSON bodies."""
