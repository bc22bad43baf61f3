"""Column expressions: hashing, JSON payloads, time formats and validation rules."""
