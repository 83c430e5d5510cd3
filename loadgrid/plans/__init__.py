"""Planning jobs built from the operators: typed tables, weekly series, roadmap, reports."""
