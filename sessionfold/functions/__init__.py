"""Column functions: payload decoding, JSON values, protection and coercion."""
