"""Login auditing against the employee directory."""
