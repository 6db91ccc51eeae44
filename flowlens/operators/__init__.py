"""DataFrame operators of the flow analytics library."""
