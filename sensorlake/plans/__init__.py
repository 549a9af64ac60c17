"""Ready-made queries over a folder of landed tables, one function each."""
