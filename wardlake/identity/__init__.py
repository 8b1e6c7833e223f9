"""Patient identity resolution: find the ids that belong to the same person."""
