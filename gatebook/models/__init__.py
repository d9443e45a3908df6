"""Models trained on the audit tables. Each can be fitted, saved and applied later."""
