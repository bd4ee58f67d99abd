"""End-to-end analyses, named runners over a folder of tables, and report rendering."""
