"""Column expressions: text cleanup, HTML text nodes and payload decoding."""
