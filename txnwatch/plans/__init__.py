"""Jobs that read the stored tables of a data folder and compose the operators."""
