"""Column expressions: lenient parsing, exact rounding, UTC timestamps and display labels."""
