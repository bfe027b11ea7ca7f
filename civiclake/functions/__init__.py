"""Column expressions: dates, text, JSON objects and keys.

Every helper returns a native Column expression, so it runs inside
whole-stage code generation with no Python in the hot path.
"""
