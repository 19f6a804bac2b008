"""Reading and writing: the raw feed, code lists, the star schema and exports."""
