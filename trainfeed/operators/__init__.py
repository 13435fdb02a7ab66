"""DataFrame operators, each implementing one step of data preparation, scoring or fitting."""
