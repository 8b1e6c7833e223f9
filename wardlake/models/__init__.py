"""Predictive models, each evaluated on held-out stays against a simple baseline."""
