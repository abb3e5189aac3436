"""Domain-agnostic DataFrame operators that remain distributed at any data size."""
