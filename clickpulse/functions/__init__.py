"""Column expressions: the wire format (split, lenient and strict time, encoding) and UTC calendar attributes."""
