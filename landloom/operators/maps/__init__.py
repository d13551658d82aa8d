"""Transform map elements into base tables, and base tables into layers and reports."""
