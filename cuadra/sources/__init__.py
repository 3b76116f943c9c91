"""Sources: staged feed tables and landed feed files."""
