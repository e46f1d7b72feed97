"""Column expressions shared by the operators: text handling and rendering."""
