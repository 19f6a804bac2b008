"""DataFrame -> DataFrame operators of the accident analytics."""
