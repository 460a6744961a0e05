"""DataFrame operators: decode, sessionize, merge, protect and conform."""
