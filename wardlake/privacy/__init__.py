"""Release masking, PII leak detection, disclosure risk and patient erasure."""
