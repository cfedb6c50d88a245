"""Reading feeds and tables, writing tables."""
