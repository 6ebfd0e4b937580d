"""DataFrame -> DataFrame operators over many runs at once."""
