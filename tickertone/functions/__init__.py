"""Column expressions: pure, row-wise or windowed, and evaluated without an action."""
