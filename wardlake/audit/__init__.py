"""Audit trails for loads, retention and data changes, plus rollback of bad loads."""
