"""Reading and writing: input tables, the paged API, landing folders and the warehouse."""
