"""Jobs: read the input tables from a data folder and run one analysis or the report."""
