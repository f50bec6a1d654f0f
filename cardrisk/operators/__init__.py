"""DataFrame -> DataFrame operators of the default-risk profile."""
