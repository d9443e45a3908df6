"""Access, threat and capture health analytics over the audit tables."""
