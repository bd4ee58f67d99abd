"""Reading tables and raw feed files, writing reports, and managing catalog objects."""
