"""Jobs: compositions of operators over the landed tables of one folder."""
