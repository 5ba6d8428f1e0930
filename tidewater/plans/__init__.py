"""Report plans: whole reports composed from the operators."""
