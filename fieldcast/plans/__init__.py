"""Jobs: each reads the tables of a data folder and returns the DataFrame it computes."""
