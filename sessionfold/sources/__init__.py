"""Message sources, configuration tables and the append-only sink."""
