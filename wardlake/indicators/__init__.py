"""Clinical indicators computed from silver stays."""
