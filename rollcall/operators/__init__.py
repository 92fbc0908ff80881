"""DataFrame-to-DataFrame operators, one module per subject area."""
