"""Source definitions and connectors."""
